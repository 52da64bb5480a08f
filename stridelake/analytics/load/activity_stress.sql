WITH points AS (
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
)
SELECT athlete_id, activity_id, points / 60 AS ztrimp, rpe_pct / 100 AS rpe_multiplier,
    feel_pct / 100 AS feel_adjustment,
    points * (rpe_pct + feel_pct) / 6000 AS activity_stress_score
FROM scored
