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
carried AS (
    SELECT n.athlete_id, n.sleep_id, n.avg_overnight_hrv AS hrv, tau::INT AS tau_days,
        coalesce(sum(points / 60 * exp(-(n.sleep_id - load_date - 1) / tau) ORDER BY load_date), 0)
            AS carried
    FROM sleep AS n
    LEFT JOIN days AS d
        ON d.athlete_id = n.athlete_id AND load_date BETWEEN n.sleep_id - 28 AND n.sleep_id - 1,
        range(1, 15) AS taus(tau)
    WHERE n.avg_overnight_hrv IS NOT NULL
    GROUP BY ALL
),
fits AS (
    SELECT athlete_id, count(*) AS nights, tau_days, regr_slope(hrv, carried) AS slope,
        regr_intercept(hrv, carried) AS intercept, corr(hrv, carried) ** 2 AS r_squared
    FROM carried
    GROUP BY athlete_id, tau_days
    HAVING count(*) >= 14 AND count(DISTINCT hrv) > 1 AND count(DISTINCT carried) > 1
),
best AS (
    SELECT * FROM fits QUALIFY r_squared >= max(r_squared) OVER (PARTITION BY athlete_id) - 1e-9
)
SELECT * FROM best QUALIFY tau_days = min(tau_days) OVER (PARTITION BY athlete_id)
