WITH gaps AS (
    SELECT *, date_diff('second', lag(timestamp) OVER w, timestamp) AS gap
    FROM records
    WHERE timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY athlete_id, activity_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, sum(if(gap > 30, 1, 0)) OVER w AS pauses_so_far
    FROM gaps
    WINDOW w AS (PARTITION BY athlete_id, activity_id ORDER BY timestamp)
)
SELECT athlete_id, activity_id, min(timestamp) AS segment_start, max(timestamp) AS segment_end,
    count(*) AS samples, avg(heart_rate) AS avg_hr, max(speed) AS max_speed
FROM numbered
GROUP BY athlete_id, activity_id, pauses_so_far
