WITH steps AS (
    SELECT athlete_id, activity_id, record_number, timestamp,
        date_trunc('week', timestamp)::DATE AS week_start, speed * 3.6 AS speed_kmh,
        coalesce(distance - lag(distance) OVER (
            PARTITION BY athlete_id, activity_id ORDER BY timestamp NULLS LAST, record_number
        ), 0) AS delta_m
    FROM records JOIN activities USING (athlete_id, activity_id)
    WHERE sport = 'running' AND start_time_gmt >= TIMESTAMP '2024-01-03 00:00:00'
),
shown AS (
    SELECT *
    FROM steps
    WHERE week_start IS NOT NULL
        AND athlete_id IN (SELECT athlete_id FROM steps WHERE speed_kmh IS NOT NULL)
    QUALIFY dense_rank() OVER (PARTITION BY athlete_id ORDER BY week_start DESC) <= 10
)
SELECT athlete_id, week_start,
    coalesce(sum(delta_m) FILTER (speed_kmh >= 0 AND speed_kmh < 30), 0) / 1000 AS distance_km,
    printf('%.1f km', distance_km) AS km_label
FROM shown
GROUP BY athlete_id, week_start
