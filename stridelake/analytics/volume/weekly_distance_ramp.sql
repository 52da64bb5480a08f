WITH weekly AS (
    SELECT athlete_id, date_trunc('week', start_time_gmt)::DATE AS week_start,
        sum(distance_m) / 1000 AS km
    FROM activities
    WHERE sport = 'running' AND start_time_gmt IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT athlete_id,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
            AS week_start
    FROM weekly
    GROUP BY athlete_id
)
SELECT athlete_id, week_start, coalesce(km, 0) AS distance_km,
    coalesce(km, 0) / nullif(lag(km) OVER w, 0) AS ramp_ratio,
    sum(coalesce(km, 0)) OVER w AS cumulative_km
FROM weeks LEFT JOIN weekly USING (athlete_id, week_start)
WINDOW w AS (PARTITION BY athlete_id ORDER BY week_start)
