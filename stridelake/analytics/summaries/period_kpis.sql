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
)
SELECT *,
    strftime(start_date, '%d/%m/%Y') || ' au ' || strftime(end_date, '%d/%m/%Y') AS period_label,
    round(total_km::DECIMAL(28, 9), 2) || ' km' AS km_label,
    round(total_minutes::DECIMAL(28, 9)) || ' min' AS minutes_label
FROM figures
