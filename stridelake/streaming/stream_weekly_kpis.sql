SELECT athlete_id, date_trunc('week', start_time_gmt)::DATE AS week_start, count(*) AS sessions,
    coalesce(sum(distance_m), 0) / 1000 AS total_km,
    coalesce(sum(total_timer_time_s), 0) / 60 AS total_minutes, max(start_time_gmt) AS last_start
FROM activities
WHERE start_time_gmt IS NOT NULL
GROUP BY ALL
