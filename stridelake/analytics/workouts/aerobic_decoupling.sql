WITH usable AS (
    SELECT athlete_id, activity_id, speed, heart_rate,
        row_number() OVER (w ORDER BY timestamp) <= count(*) OVER w // 2 AS is_early
    FROM records JOIN activities USING (athlete_id, activity_id)
    WHERE sport = 'running' AND timestamp IS NOT NULL
        AND heart_rate BETWEEN 1 AND 204 AND speed * 3.6 > 0 AND speed * 3.6 < 30
    WINDOW w AS (PARTITION BY athlete_id, activity_id)
)
SELECT athlete_id, activity_id, count(*) AS samples,
    60 * sum(speed) / sum(heart_rate) AS efficiency,
    60 * sum(speed) FILTER (is_early) / sum(heart_rate) FILTER (is_early) AS first_half,
    60 * sum(speed) FILTER (NOT is_early) / sum(heart_rate) FILTER (NOT is_early) AS second_half,
    second_half / first_half AS retention
FROM usable
GROUP BY athlete_id, activity_id
HAVING count(*) >= 60
