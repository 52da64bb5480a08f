WITH cells AS (
    SELECT athlete_id,
        CASE
            WHEN heart_rate BETWEEN 0 AND 153 THEN 1
            WHEN heart_rate BETWEEN 154 AND 173 THEN 2
            WHEN heart_rate BETWEEN 174 AND 188 THEN 3
            WHEN heart_rate BETWEEN 189 AND 195 THEN 4
            WHEN heart_rate BETWEEN 196 AND 204 THEN 5
            ELSE 0
        END AS hr_zone,
        coalesce(CASE
            WHEN speed * 3.6 >= 30 THEN NULL
            WHEN speed * 3.6 >= 21 THEN 5
            WHEN speed * 3.6 >= 19 THEN 4
            WHEN speed * 3.6 >= 16 THEN 3
            WHEN speed * 3.6 >= 13 THEN 2
            WHEN speed * 3.6 >= 0 THEN 1
        END, 0) AS speed_zone,
        count(*) AS samples
    FROM records JOIN activities USING (athlete_id, activity_id)
    WHERE sport = 'running'
    GROUP BY ALL
)
SELECT *, samples / sum(samples) OVER (PARTITION BY athlete_id) AS sample_share
FROM cells
