WITH steps AS (
    SELECT athlete_id, activity_id, record_number, timestamp,
        date_trunc('week', timestamp)::DATE AS week_start, speed * 3.6 AS speed_kmh,
        coalesce(distance - lag(distance) OVER (
            PARTITION BY athlete_id, activity_id ORDER BY timestamp NULLS LAST, record_number
        ), 0) AS delta_m
    FROM records
),
from_samples AS (
    SELECT athlete_id, activity_id, count(*) AS samples, sum(delta_m) AS record_distance_m,
        sum(if(timestamp IS NOT NULL AND speed_kmh >= 0 AND speed_kmh < 30, delta_m, 0))
            AS zoned_distance_m
    FROM steps
    GROUP BY ALL
),
from_laps AS (
    SELECT athlete_id, activity_id, sum(distance_m) AS lap_distance_m FROM laps GROUP BY ALL
)
SELECT athlete_id, activity_id, distance_m, lap_distance_m, record_distance_m, zoned_distance_m,
    CASE WHEN distance_m > 0 THEN zoned_distance_m / distance_m END AS zoned_share,
    CASE WHEN total_timer_time_s > 0 THEN coalesce(samples, 0) / total_timer_time_s END
        AS samples_per_second
FROM activities
LEFT JOIN from_laps USING (athlete_id, activity_id)
LEFT JOIN from_samples USING (athlete_id, activity_id)
