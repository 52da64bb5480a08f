WITH dated AS (
    SELECT athlete_id, total_timer_time_s, start_time_gmt::DATE AS day,
        dense_rank() OVER (PARTITION BY athlete_id ORDER BY start_time_gmt::DATE)::INT AS day_rank
    FROM activities
    WHERE start_time_gmt IS NOT NULL
),
streaks AS (
    SELECT athlete_id, min(day) AS first_date, max(day) AS last_date,
        count(DISTINCT day)::INT AS streak_days, count(*) AS sessions,
        coalesce(sum(total_timer_time_s), 0) / 60 AS total_minutes
    FROM dated
    GROUP BY athlete_id, day - day_rank
)
SELECT *,
    (first_date - lag(last_date) OVER (PARTITION BY athlete_id ORDER BY first_date) - 1)::INT
        AS rest_days_before
FROM streaks
