WITH measured AS (
    SELECT athlete_id, activity_id, timestamp, round(distance * 100) AS cm
    FROM records JOIN activities USING (athlete_id, activity_id)
    WHERE sport = 'running' AND timestamp IS NOT NULL AND distance IS NOT NULL
),
steps AS (
    SELECT *, cm - lag(cm) OVER w AS step,
        date_diff('second', lag(timestamp) OVER w, timestamp) AS gap
    FROM measured
    WINDOW w AS (PARTITION BY athlete_id, activity_id ORDER BY timestamp)
),
points AS (
    SELECT athlete_id, activity_id, timestamp,
        sum(if(abs(step) * 3.6::DOUBLE < 3000 * gap, step, 0))
            OVER (PARTITION BY athlete_id, activity_id ORDER BY timestamp) AS cm
    FROM steps
),
per_run AS (
    SELECT a.athlete_id, a.activity_id, metres,
        min(date_diff('second', a.timestamp, b.timestamp)) AS seconds
    FROM points AS a
    JOIN points AS b
        ON b.athlete_id = a.athlete_id AND b.activity_id = a.activity_id
            AND b.timestamp > a.timestamp
    JOIN (VALUES (800), (1500), (3000), (5000)) AS targets(metres) ON b.cm - a.cm >= 100 * metres
    GROUP BY ALL
),
best AS (
    SELECT athlete_id, metres, min(seconds) AS seconds
    FROM per_run
    GROUP BY ALL
)
SELECT athlete_id, count(*) AS distances, regr_slope(metres, seconds) * 3.6 AS critical_speed_kmh,
    regr_intercept(metres, seconds) AS reserve_m, regr_r2(metres, seconds) AS r_squared
FROM best
GROUP BY athlete_id
HAVING count(*) >= 3 AND covar_pop(metres, seconds) > 0
