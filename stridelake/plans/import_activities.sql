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
        max(value) FILTER (name = 'sport') AS sport,
        max(moment) FILTER (name = 'start_time') AS start_time_gmt,
        max(number) FILTER (name = 'total_distance') AS distance_m,
        max(number) FILTER (name = 'total_elapsed_time') AS total_elapsed_time_s,
        max(number) FILTER (name = 'total_timer_time') AS total_timer_time_s,
        max(number) FILTER (name = 'total_calories') AS calories,
        max(number) FILTER (name = 'avg_heart_rate') AS avg_hr,
        max(number) FILTER (name = 'max_heart_rate') AS max_hr,
        max(number) FILTER (name = 'avg_running_cadence') AS avg_cadence,
        max(whole) FILTER (name = 'num_laps') AS num_laps,
        max(number) FILTER (name = 'total_ascent') AS total_ascent,
        max(number) FILTER (name = 'total_descent') AS total_descent,
        max(whole) FILTER (name = 'unknown_193') AS workout_rpe,
        max(whole) FILTER (name = 'unknown_192') AS workout_feel
    FROM chosen
    LEFT JOIN (SELECT * FROM last_values WHERE message_type = 'session')
        USING (athlete_id, file_name)
    GROUP BY ALL
)
SELECT * FROM new_activities
