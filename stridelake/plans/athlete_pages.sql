WITH periods(period, start_date, end_date) AS (
    VALUES ('this_week', DATE '2024-03-11', DATE '2024-03-17'),
        ('last_week', DATE '2024-03-04', DATE '2024-03-10'),
        ('this_month', DATE '2024-03-01', DATE '2024-03-31'),
        ('last_month', DATE '2024-02-01', DATE '2024-02-29'),
        ('year_to_date', DATE '2024-01-01', DATE '2024-03-13')
),
figures AS (
    SELECT athlete_id, period, start_date, end_date,
        coalesce(sum(distance_m), 0) / 1000 AS total_km, count(*) AS sessions,
        coalesce(sum(total_timer_time_s), 0) / 60 AS total_minutes
    FROM activities JOIN periods ON start_time_gmt::DATE BETWEEN start_date AND end_date
    GROUP BY ALL
),
settings AS (
    SELECT athlete_id,
        if(len(hr_edges) = 6 AND len(list_distinct(hr_edges)) = 6
            AND hr_edges = list_sort(hr_edges), hr_edges, [0, 153, 173, 188, 195, 204]) AS e,
        if(len(speed_edges_kmh) = 6 AND len(list_distinct(speed_edges_kmh)) = 6
            AND speed_edges_kmh = list_sort(speed_edges_kmh),
            speed_edges_kmh, [0, 13, 16, 19, 21, 30]) AS s,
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
),
steps AS (
    SELECT athlete_id, date_trunc('week', timestamp)::DATE AS week_start, speed * 3.6 AS kmh,
        coalesce(distance - lag(distance) OVER (
            PARTITION BY athlete_id, activity_id ORDER BY timestamp NULLS LAST, record_number
        ), 0) AS delta_m
    FROM records JOIN activities USING (athlete_id, activity_id)
    WHERE sport = 'running' AND start_time_gmt >= TIMESTAMP '2024-01-03 00:00:00'
),
shown AS (
    SELECT * FROM steps
    WHERE week_start IS NOT NULL
        AND athlete_id IN (SELECT athlete_id FROM steps WHERE kmh IS NOT NULL)
    QUALIFY dense_rank() OVER (PARTITION BY athlete_id ORDER BY week_start DESC) <= 10
),
volume AS (
    SELECT athlete_id, week_start, zone::INTEGER AS zone,
        coalesce(sum(delta_m) FILTER (kmh >= s[zone] AND kmh < s[zone + 1]), 0) / 1000 AS km
    FROM shown JOIN settings USING (athlete_id), range(1, 6) AS zones(zone)
    GROUP BY ALL
),
days AS (SELECT athlete_id, day, sum(units) / 6000 AS score FROM rated GROUP BY ALL)
SELECT athlete_id, period, 'key_figures' AS section, n::INTEGER AS line_number,
    NULL::DATE AS line_date, ['Distance Totale', 'Sessions', 'Temps d''effort'][n] AS label,
    [total_km, sessions, total_minutes][n] AS value, NULL::BIGINT AS activity_id
FROM figures, range(1, 4) AS lines(n)
UNION ALL
SELECT athlete_id, period, 'daily_stress',
    row_number() OVER (PARTITION BY athlete_id, period ORDER BY day)::INTEGER,
    day, NULL, score, NULL
FROM figures JOIN days USING (athlete_id)
WHERE day BETWEEN start_date AND end_date
UNION ALL
SELECT athlete_id, period, 'weekly_volume',
    row_number() OVER (PARTITION BY athlete_id, period ORDER BY week_start, zone)::INTEGER,
    week_start, ['Z1 - Endurance', 'Z2 - Marathon', 'Z3 - Seuil', 'Z4 - VMA', 'Z5 - Max'][zone],
    km, NULL
FROM figures JOIN volume USING (athlete_id)
UNION ALL
SELECT athlete_id, period, 'activities',
    row_number() OVER (
        PARTITION BY athlete_id, period ORDER BY start_time_gmt DESC, activity_id DESC
    )::INTEGER,
    start_time_gmt::DATE, sport, distance_m, activity_id
FROM figures JOIN activities USING (athlete_id)
WHERE start_time_gmt::DATE BETWEEN start_date AND end_date
