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
week_days AS (
    SELECT DISTINCT athlete_id, date_trunc('week', load_date)::DATE AS week_start,
        week_start + weekday::INT AS day
    FROM days, range(7) AS weekdays(weekday)
),
filled AS (
    SELECT w.athlete_id, week_start, coalesce(points, 0) AS points
    FROM week_days AS w LEFT JOIN days AS d ON d.athlete_id = w.athlete_id AND d.load_date = w.day
)
SELECT athlete_id, week_start, sum(points) / 60 AS weekly_load,
    count(*) FILTER (points = 0)::INT AS rest_days,
    CASE WHEN min(points) < max(points) THEN avg(points) / stddev_pop(points) END AS monotony,
    weekly_load * monotony AS strain
FROM filled
GROUP BY athlete_id, week_start
