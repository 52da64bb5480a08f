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
measures AS (
    SELECT athlete_id, lag_days::INT AS lag_days, sleep_id - lag_days::INT AS load_date,
        unnest(['avg_overnight_hrv', 'resting_heart_rate', 'overall_score']) AS measure,
        unnest([avg_overnight_hrv, resting_heart_rate, overall_score]) AS value
    FROM sleep, range(1, 4) AS lags(lag_days)
)
SELECT athlete_id, measure, lag_days, count(value) AS pairs,
    CASE WHEN count(value) >= 3 AND count(DISTINCT value) > 1
            AND count(DISTINCT coalesce(points, 0)) FILTER (value IS NOT NULL) > 1
        THEN corr(value, coalesce(points, 0) / 60) END AS correlation
FROM measures LEFT JOIN days USING (athlete_id, load_date)
GROUP BY ALL
