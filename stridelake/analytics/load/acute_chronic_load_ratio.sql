WITH points AS (
    SELECT athlete_id, activity_id,
        sum(CASE
            WHEN heart_rate BETWEEN 0 AND 153 THEN 1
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
days AS (
    SELECT athlete_id, start_time_gmt::DATE AS load_date, coalesce(sum(points), 0) AS points
    FROM activities LEFT JOIN points USING (athlete_id, activity_id)
    WHERE start_time_gmt IS NOT NULL
    GROUP BY ALL
),
dates AS (
    SELECT athlete_id,
        unnest(generate_series(min(load_date), DATE '2024-03-13', INTERVAL 1 DAY))::DATE
            AS load_date
    FROM days
    GROUP BY athlete_id
),
calendar AS (
    SELECT athlete_id, load_date, coalesce(points, 0) AS points,
        row_number() OVER (PARTITION BY athlete_id ORDER BY load_date) AS day_number
    FROM dates LEFT JOIN days USING (athlete_id, load_date)
)
SELECT athlete_id, load_date,
    sum(points) OVER (w ROWS 6 PRECEDING) / (60 * 7) AS acute_load,
    sum(points) OVER (w ROWS 27 PRECEDING) / (60 * 28) AS chronic_load,
    acute_load / nullif(chronic_load, 0) AS load_ratio,
    day_number >= 28 AS full_history
FROM calendar
WINDOW w AS (PARTITION BY athlete_id ORDER BY load_date)
