SELECT athlete_id, start_time_gmt::DATE AS activity_date,
    sum(distance_m) / 1000 AS total_distance_km
FROM activities
WHERE sport = 'running'
GROUP BY ALL
