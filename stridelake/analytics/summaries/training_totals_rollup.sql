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
dated AS (
    SELECT *, date_trunc('month', start_time_gmt)::DATE AS month_start
    FROM activities LEFT JOIN points USING (athlete_id, activity_id)
    WHERE start_time_gmt IS NOT NULL
)
SELECT athlete_id,
    ['month_sport', 'month', 'sport', 'all'][grouping(month_start, sport) + 1] AS grain,
    month_start, sport, count(*) AS sessions,
    coalesce(sum(distance_m), 0) / 1000 AS total_km,
    coalesce(sum(total_timer_time_s), 0) / 60 AS total_minutes,
    coalesce(sum(total_ascent), 0) AS ascent_m,
    coalesce(sum(points), 0) / 60 AS total_load
FROM dated
GROUP BY athlete_id, CUBE (month_start, sport)
