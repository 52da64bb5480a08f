WITH zoned AS (
    SELECT athlete_id, activity_id,
        CASE
            WHEN heart_rate BETWEEN 0 AND 153 THEN 1
            WHEN heart_rate BETWEEN 154 AND 173 THEN 2
            WHEN heart_rate BETWEEN 174 AND 188 THEN 3
            WHEN heart_rate BETWEEN 189 AND 195 THEN 4
            WHEN heart_rate BETWEEN 196 AND 204 THEN 5
            ELSE 0
        END AS zone
    FROM records
    WHERE heart_rate IS NOT NULL
),
weekly AS (
    SELECT athlete_id, date_trunc('week', start_time_gmt)::DATE AS week_start,
        zones.number::INT AS zone, count(*) FILTER (zoned.zone = zones.number) AS seconds
    FROM zoned JOIN activities USING (athlete_id, activity_id), range(1, 6) AS zones(number)
    WHERE zoned.zone > 0 AND start_time_gmt IS NOT NULL
    GROUP BY ALL
)
SELECT athlete_id, week_start, zone, seconds / 60 AS zone_minutes,
    seconds / sum(seconds) OVER w AS time_share,
    seconds * zone / sum(seconds * zone) OVER w AS load_share
FROM weekly
WINDOW w AS (PARTITION BY athlete_id, week_start)
