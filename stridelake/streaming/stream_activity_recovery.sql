SELECT a.athlete_id, activity_id, sleep_id, sport, total_timer_time_s, workout_rpe, overall_score,
    avg_overnight_hrv, resting_heart_rate
FROM activities AS a
JOIN sleep AS s ON s.athlete_id = a.athlete_id AND s.sleep_id = a.start_time_gmt::DATE + 1
