WITH linked AS (
    SELECT l.id, l.athlete_id, coalesce(l.activity_id, max(a.activity_id)) AS activity_id,
        count(a.activity_id) > 0 AS is_relinked
    FROM laps AS l
    LEFT JOIN activities AS a
        ON a.athlete_id = l.athlete_id AND l.activity_id IS NULL AND a.start_time_gmt IS NULL
            AND a.activity_id
                BETWEEN strftime(l.start_time_gmt - INTERVAL 24 HOURS, '%Y%m%d%H%M%S')::BIGINT
                AND strftime(l.start_time_gmt, '%Y%m%d%H%M%S')::BIGINT
    GROUP BY l.id, l.athlete_id, l.activity_id
),
owned AS (SELECT * FROM records JOIN activities USING (athlete_id, activity_id))
SELECT 'laps' AS table_name, athlete_id, activity_id, id AS row_id, 'relinked' AS action,
    NULL::DOUBLE AS old_value
FROM linked
WHERE is_relinked
UNION ALL
SELECT 'laps', athlete_id, activity_id, id, 'quarantined', NULL
FROM linked ANTI JOIN activities USING (athlete_id, activity_id)
UNION ALL
SELECT 'records', athlete_id, activity_id, record_number, 'quarantined', NULL
FROM records ANTI JOIN activities USING (athlete_id, activity_id)
UNION ALL
SELECT 'records', athlete_id, activity_id, record_number, 'hr_cleared', heart_rate
FROM owned
WHERE heart_rate NOT BETWEEN 1 AND 204
UNION ALL
SELECT 'records', athlete_id, activity_id, record_number, 'speed_cleared', speed
FROM owned
WHERE sport = 'running' AND (speed * 3.6 < 0 OR speed * 3.6 >= 30)
