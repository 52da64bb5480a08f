WITH offences(athlete_id, check_name) AS (
    SELECT athlete_id, 'lap_without_activity'
    FROM laps ANTI JOIN activities USING (athlete_id, activity_id)
    UNION ALL
    SELECT athlete_id, 'record_without_activity'
    FROM records ANTI JOIN activities USING (athlete_id, activity_id)
    UNION ALL
    SELECT athlete_id, 'record_without_timestamp' FROM records WHERE timestamp IS NULL
    UNION ALL
    SELECT athlete_id, 'activity_without_start' FROM activities WHERE start_time_gmt IS NULL
    UNION ALL
    SELECT athlete_id, 'activity_without_records'
    FROM activities ANTI JOIN records USING (athlete_id, activity_id)
    UNION ALL
    SELECT athlete_id, 'lap_count_mismatch'
    FROM activities LEFT JOIN laps USING (athlete_id, activity_id)
    GROUP BY athlete_id, activity_id, num_laps
    HAVING num_laps <> count(id)
    UNION ALL
    SELECT athlete_id, 'sleep_stage_mismatch'
    FROM sleep
    WHERE deep_sleep_seconds::BIGINT + light_sleep_seconds + rem_sleep_seconds
        <> total_sleep_seconds
)
SELECT athlete_id, check_name, count(*) AS violations
FROM offences
GROUP BY ALL
