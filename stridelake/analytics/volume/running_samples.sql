WITH steps AS (
    SELECT athlete_id, activity_id, record_number, timestamp,
        date_trunc('week', timestamp)::DATE AS week_start, speed * 3.6 AS speed_kmh,
        CASE
            WHEN speed * 3.6 >= 30 THEN NULL
            WHEN speed * 3.6 >= 21 THEN 5
            WHEN speed * 3.6 >= 19 THEN 4
            WHEN speed * 3.6 >= 16 THEN 3
            WHEN speed * 3.6 >= 13 THEN 2
            WHEN speed * 3.6 >= 0 THEN 1
        END AS zone,
        coalesce(distance - lag(distance) OVER (
            PARTITION BY athlete_id, activity_id ORDER BY timestamp NULLS LAST, record_number
        ), 0) AS delta_m
    FROM records JOIN activities USING (athlete_id, activity_id)
    WHERE sport = 'running' AND start_time_gmt >= TIMESTAMP '2024-01-03 00:00:00'
)
SELECT * FROM steps
