WITH settings AS (
    SELECT athlete_id,
        if(len(hr_edges) = 6 AND len(list_distinct(hr_edges)) = 6
            AND hr_edges = list_sort(hr_edges), hr_edges, [0, 153, 173, 188, 195, 204]) AS e,
        if(len(weights) = 5 AND list_count(weights) = 5, weights, [1, 2, 3, 4, 5]) AS w
    FROM (SELECT DISTINCT athlete_id FROM activities) LEFT JOIN zone_profiles USING (athlete_id)
),
rated AS (
    SELECT athlete_id, start_time_gmt::DATE AS day,
        if(heart_rate = e[1], 1, len(list_filter(e, lambda edge: edge < heart_rate))) AS hr_zone,
        if(heart_rate > e[1] AND heart_rate <= e[6], w[hr_zone], 0)::BIGINT * (
            CASE WHEN workout_rpe <= 4 THEN 90 WHEN workout_rpe <= 6 THEN 100
                WHEN workout_rpe <= 8 THEN 115 ELSE 130 END
            + CASE WHEN workout_feel <= 30 THEN 10 WHEN workout_feel >= 70 THEN -10 ELSE 0 END
        ) AS units
    FROM records JOIN activities USING (athlete_id, activity_id) JOIN settings USING (athlete_id)
    WHERE heart_rate IS NOT NULL AND start_time_gmt IS NOT NULL
)
SELECT athlete_id, day AS activity_date, sum(units) / 6000 AS daily_stress_score
FROM rated
WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-03-13'
GROUP BY ALL
