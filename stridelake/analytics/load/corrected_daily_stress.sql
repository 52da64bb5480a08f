WITH timed AS (
    SELECT *, date_diff('second', timestamp, lead(timestamp) OVER w) AS gap
    FROM records
    WHERE timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY athlete_id, activity_id ORDER BY timestamp)
),
points AS (
    SELECT athlete_id, activity_id,
        sum(if(gap <= 30, gap, 1) * CASE
            WHEN heart_rate BETWEEN 1 AND 153 THEN 1
            WHEN heart_rate BETWEEN 154 AND 173 THEN 2
            WHEN heart_rate BETWEEN 174 AND 188 THEN 3
            WHEN heart_rate BETWEEN 189 AND 195 THEN 4
            WHEN heart_rate BETWEEN 196 AND 204 THEN 5
            ELSE 0
        END)::BIGINT AS points
    FROM timed
    WHERE heart_rate IS NOT NULL
    GROUP BY ALL
),
habits AS (
    SELECT athlete_id,
        count(*) FILTER (workout_rpe > 10) > count(*) FILTER (workout_rpe < 10) AS rates_to_100
    FROM activities
    GROUP BY ALL
),
recorded AS (
    SELECT *,
        if(workout_rpe > 10 OR workout_rpe = 10 AND rates_to_100, workout_rpe / 10, workout_rpe)
            AS rpe,
        CASE WHEN rpe <= 4 THEN 90 WHEN rpe > 8 THEN 130 WHEN rpe > 6 THEN 115 ELSE 100 END
            + CASE WHEN workout_feel <= 30 THEN 10 WHEN workout_feel >= 70 THEN -10 ELSE 0 END
            AS pct,
        epoch(start_time_gmt) AS opens, total_elapsed_time_s AS seconds
    FROM activities JOIN points USING (athlete_id, activity_id) JOIN habits USING (athlete_id)
    WHERE start_time_gmt IS NOT NULL
),
reached AS (
    SELECT *,
        max(opens + seconds) OVER (
            PARTITION BY athlete_id ORDER BY opens, seconds DESC, activity_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS open_until
    FROM recorded
),
marked AS (
    SELECT *, least(coalesce(open_until - opens, 0), seconds) AS shared,
        CASE
            WHEN (seconds > 0) IS NOT TRUE OR shared <= 60 AND shared < seconds - shared THEN 1
            WHEN seconds - shared <= 60 THEN 0
            ELSE (seconds - shared) / seconds
        END AS own_share
    FROM reached
)
SELECT athlete_id, start_time_gmt::DATE AS activity_date,
    count(*) FILTER (own_share > 0.5) AS sessions,
    count(*) FILTER (own_share <= 0.5) AS double_recordings,
    sum(points * pct * own_share) / 6000 AS corrected_stress_score
FROM marked
GROUP BY ALL
