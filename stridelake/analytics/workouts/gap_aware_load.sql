WITH timed AS (
    SELECT athlete_id, activity_id, heart_rate,
        date_diff('second', timestamp, lead(timestamp) OVER w) AS gap,
        CASE
            WHEN heart_rate BETWEEN 0 AND 153 THEN 1
            WHEN heart_rate BETWEEN 154 AND 173 THEN 2
            WHEN heart_rate BETWEEN 174 AND 188 THEN 3
            WHEN heart_rate BETWEEN 189 AND 195 THEN 4
            WHEN heart_rate BETWEEN 196 AND 204 THEN 5
            ELSE 0
        END AS zone
    FROM records
    WHERE timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY athlete_id, activity_id ORDER BY timestamp)
)
SELECT athlete_id, activity_id, sum(if(gap <= 30, gap, 1))::BIGINT AS recorded_s,
    sum(if(gap <= 30, gap, 1) * zone) / 60 AS timed_ztrimp, sum(zone) / 60 AS counted_ztrimp
FROM timed
GROUP BY ALL
HAVING count(heart_rate) > 0
