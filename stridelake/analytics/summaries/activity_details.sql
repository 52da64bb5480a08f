SELECT athlete_id, activity_id,
    row_number() OVER (PARTITION BY athlete_id ORDER BY start_time_gmt DESC, activity_id DESC)::INT
        AS list_position,
    start_time_gmt, sport, distance_m, total_timer_time_s, total_ascent, avg_hr, workout_rpe,
    workout_feel
FROM activities
WHERE start_time_gmt::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-03-13'
