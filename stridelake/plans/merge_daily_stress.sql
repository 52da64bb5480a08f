WITH messages AS (
    SELECT DISTINCT * FROM activity_messages
),
fields AS (
    SELECT athlete_id, file_name, message_index, message_type,
        generate_subscripts(fields, 1) AS place, unnest(fields, recursive := true)
    FROM messages
),
-- The last value of each name in a message; a file's sessions count as one message.
last_values AS (
    SELECT *, try_strptime(value, '%Y-%m-%d %H:%M:%S') AS moment,
        if(isfinite(TRY_CAST(value AS DOUBLE)), TRY_CAST(value AS DOUBLE), NULL) AS number,
        TRY_CAST(trunc(number) AS INT) AS whole
    FROM fields
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, file_name, message_type, name,
            if(message_type = 'session', NULL, message_index)
        ORDER BY message_index DESC, place DESC
    ) = 1
),
starts AS (
    SELECT m.athlete_id, m.file_name,
        strftime(coalesce(
            max(moment) FILTER (m.message_type = 'session'),
            first(moment ORDER BY m.message_index) FILTER (m.message_type = 'lap')
        ), '%Y%m%d%H%M%S')::BIGINT AS activity_id
    FROM messages AS m
    LEFT JOIN (SELECT * FROM last_values WHERE name = 'start_time')
        USING (athlete_id, file_name, message_index)
    GROUP BY ALL
    HAVING count(m.error) = 0
),
chosen AS (
    SELECT *
    FROM starts
    ANTI JOIN activities USING (athlete_id, activity_id)
    WHERE activity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY file_name) = 1
),
new_activities AS (
    SELECT athlete_id, activity_id,
        max(moment) FILTER (name = 'start_time') AS start_time_gmt,
        max(whole) FILTER (name = 'unknown_193') AS workout_rpe,
        max(whole) FILTER (name = 'unknown_192') AS workout_feel
    FROM chosen
    LEFT JOIN (SELECT * FROM last_values WHERE message_type = 'session')
        USING (athlete_id, file_name)
    GROUP BY ALL
),
samples AS (
    SELECT athlete_id, activity_id,
        row_number() OVER (PARTITION BY athlete_id, activity_id ORDER BY message_index)::INT
            AS record_number,
        max(moment) FILTER (name = 'timestamp') AS timestamp,
        max(whole) FILTER (name = 'heart_rate') AS heart_rate
    FROM chosen JOIN last_values USING (athlete_id, file_name)
    WHERE message_type = 'record' AND name IN (
        'timestamp', 'heart_rate', 'cadence', 'distance', 'power', 'enhanced_speed',
        'enhanced_altitude'
    )
    GROUP BY athlete_id, activity_id, message_index
),
new_records AS (
    SELECT * FROM samples
    QUALIFY timestamp IS NULL
        OR record_number = min(record_number) OVER (PARTITION BY athlete_id, activity_id, timestamp)
),
all_activities AS (
    SELECT *, false AS is_new FROM activities
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM new_activities
),
all_records AS (
    SELECT *, false AS is_new FROM records
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM new_records
),
points AS (
    SELECT athlete_id, activity_id, is_new,
        sum(CASE
            WHEN heart_rate BETWEEN 1 AND 153 THEN 1
            WHEN heart_rate BETWEEN 154 AND 173 THEN 2
            WHEN heart_rate BETWEEN 174 AND 188 THEN 3
            WHEN heart_rate BETWEEN 189 AND 195 THEN 4
            WHEN heart_rate BETWEEN 196 AND 204 THEN 5
            ELSE 0
        END)::BIGINT AS points
    FROM all_records
    WHERE heart_rate IS NOT NULL
    GROUP BY ALL
),
scored AS (
    SELECT *, start_time_gmt::DATE AS activity_date,
        CASE WHEN workout_rpe <= 4 THEN 90 WHEN workout_rpe <= 6 THEN 100
            WHEN workout_rpe <= 8 THEN 115 ELSE 130 END AS rpe_pct,
        CASE WHEN workout_feel <= 30 THEN 10 WHEN workout_feel >= 70 THEN -10 ELSE 0 END AS feel_pct
    FROM all_activities JOIN points USING (athlete_id, activity_id, is_new)
)
SELECT athlete_id, activity_date, count(*) AS activity_count,
    sum(points * (rpe_pct + feel_pct)) / 6000 AS daily_stress_score,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS action
FROM scored
WHERE activity_date IS NOT NULL
GROUP BY ALL
