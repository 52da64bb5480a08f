WITH flagged AS (
    SELECT athlete_id, activity_id, timestamp, heart_rate,
        (lag(heart_rate) OVER w BETWEEN 174 AND 204
            AND date_diff('second', lag(timestamp) OVER w, timestamp) <= 30) IS NOT TRUE AS opens
    FROM records
    WHERE timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY athlete_id, activity_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER w AS stretch
    FROM flagged
    WHERE heart_rate BETWEEN 174 AND 204
    WINDOW w AS (PARTITION BY athlete_id, activity_id ORDER BY timestamp)
),
stretches AS (
    SELECT athlete_id, activity_id, min(timestamp) AS start_time, max(timestamp) AS end_time,
        date_diff('second', start_time, end_time) AS duration_s, count(*) AS samples,
        avg(heart_rate) AS avg_hr, max(heart_rate) AS max_hr
    FROM numbered
    GROUP BY athlete_id, activity_id, stretch
    HAVING duration_s >= 60
)
SELECT athlete_id, activity_id, (row_number() OVER w)::INT AS interval_number, start_time,
    duration_s, samples, avg_hr, max_hr,
    date_diff('second', lag(end_time) OVER w, start_time) AS recovery_s
FROM stretches
WINDOW w AS (PARTITION BY athlete_id, activity_id ORDER BY start_time)
