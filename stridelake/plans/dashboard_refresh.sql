WITH periods(period, start_date, end_date) AS (
    VALUES ('this_week', DATE '2024-03-11', DATE '2024-03-17'),
        ('last_week', DATE '2024-03-04', DATE '2024-03-10'),
        ('this_month', DATE '2024-03-01', DATE '2024-03-31'),
        ('last_month', DATE '2024-02-01', DATE '2024-02-29'),
        ('year_to_date', DATE '2024-01-01', DATE '2024-03-13')
),
figures AS (
    SELECT athlete_id, period, start_date, end_date,
        coalesce(sum(distance_m), 0) / 1000 AS total_km, count(*) AS sessions,
        coalesce(sum(total_timer_time_s), 0) / 60 AS total_minutes
    FROM activities JOIN periods ON start_time_gmt::DATE BETWEEN start_date AND end_date
    GROUP BY ALL
),
points AS (
    SELECT athlete_id, activity_id,
        sum(CASE
            WHEN heart_rate BETWEEN 1 AND 153 THEN 1
            WHEN heart_rate BETWEEN 154 AND 173 THEN 2
            WHEN heart_rate BETWEEN 174 AND 188 THEN 3
            WHEN heart_rate BETWEEN 189 AND 195 THEN 4
            WHEN heart_rate BETWEEN 196 AND 204 THEN 5
            ELSE 0
        END)::BIGINT AS points
    FROM records
    WHERE heart_rate IS NOT NULL
    GROUP BY ALL
),
scored AS (
    SELECT *, start_time_gmt::DATE AS activity_date,
        CASE WHEN workout_rpe <= 4 THEN 90 WHEN workout_rpe <= 6 THEN 100
            WHEN workout_rpe <= 8 THEN 115 ELSE 130 END AS rpe_pct,
        CASE WHEN workout_feel <= 30 THEN 10 WHEN workout_feel >= 70 THEN -10 ELSE 0 END AS feel_pct
    FROM activities JOIN points USING (athlete_id, activity_id)
),
stress AS (
    SELECT athlete_id, period, count(DISTINCT activity_date) AS days,
        sum(points * (rpe_pct + feel_pct)) / 6000 AS score
    FROM scored JOIN periods ON activity_date BETWEEN start_date AND end_date
    GROUP BY ALL
),
steps AS (
    SELECT athlete_id, activity_id, record_number, timestamp,
        date_trunc('week', timestamp)::DATE AS week_start, speed * 3.6 AS speed_kmh,
        coalesce(distance - lag(distance) OVER (
            PARTITION BY athlete_id, activity_id ORDER BY timestamp NULLS LAST, record_number
        ), 0) AS delta_m
    FROM records JOIN activities USING (athlete_id, activity_id)
    WHERE sport = 'running' AND start_time_gmt >= TIMESTAMP '2024-01-03 00:00:00'
),
shown AS (
    SELECT *
    FROM steps
    WHERE week_start IS NOT NULL
        AND athlete_id IN (SELECT athlete_id FROM steps WHERE speed_kmh IS NOT NULL)
    QUALIFY dense_rank() OVER (PARTITION BY athlete_id ORDER BY week_start DESC) <= 10
),
volume AS (
    SELECT athlete_id, count(DISTINCT week_start) AS weeks,
        coalesce(sum(delta_m) FILTER (speed_kmh >= 0 AND speed_kmh < 30), 0) / 1000 AS km
    FROM shown
    GROUP BY ALL
)
SELECT athlete_id, period, sessions, total_km, total_minutes,
    coalesce(days, 0) AS stress_days, coalesce(score, 0) AS total_stress,
    coalesce(weeks, 0) AS volume_weeks, coalesce(km, 0) AS volume_km
FROM figures LEFT JOIN stress USING (athlete_id, period) LEFT JOIN volume USING (athlete_id)
