WITH steps AS (
    SELECT athlete_id, heart_rate,
        date_diff('second', lag(timestamp) OVER w, timestamp) AS seconds,
        round(distance * 100) - lag(round(distance * 100)) OVER w AS run_cm,
        round(altitude * 100) - lag(round(altitude * 100)) OVER w AS rise_cm
    FROM records JOIN activities USING (athlete_id, activity_id)
    WHERE sport = 'running' AND timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY athlete_id, activity_id ORDER BY timestamp)
)
SELECT athlete_id, greatest(-20, least(20, floor(100 * rise_cm / run_cm)))::INT AS gradient_pct,
    count(*) AS step_count, sum(run_cm) / 100 AS distance_m,
    3.6 * (sum(run_cm) / 100) / sum(seconds) AS speed_kmh,
    avg(heart_rate) FILTER (heart_rate BETWEEN 1 AND 204) AS avg_hr
FROM steps
WHERE seconds <= 30 AND run_cm >= 100 AND rise_cm IS NOT NULL
GROUP BY ALL
