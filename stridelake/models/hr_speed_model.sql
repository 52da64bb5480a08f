SELECT athlete_id, date_trunc('month', start_time_gmt)::DATE AS month_start, count(*) AS samples,
    regr_slope(heart_rate, speed * 3.6) AS slope,
    regr_intercept(heart_rate, speed * 3.6) AS intercept,
    corr(heart_rate, speed * 3.6) ** 2 AS r_squared,
    CASE WHEN slope > 0 THEN (173 - intercept) / slope END AS speed_at_173_kmh
FROM records JOIN activities USING (athlete_id, activity_id)
WHERE sport = 'running' AND start_time_gmt IS NOT NULL
    AND heart_rate BETWEEN 1 AND 204 AND speed * 3.6 > 0 AND speed * 3.6 < 30
GROUP BY athlete_id, month_start
HAVING count(*) >= 100 AND count(DISTINCT speed) > 1 AND count(DISTINCT heart_rate) > 1
