WITH winners AS (
    SELECT * FROM profile_edits
    WHERE (hr_edges IS NULL
            OR (len(hr_edges) = 6 AND len(list_distinct(hr_edges)) = 6
                AND hr_edges = list_sort(hr_edges)))
        AND (speed_edges_kmh IS NULL
            OR (len(speed_edges_kmh) = 6 AND len(list_distinct(speed_edges_kmh)) = 6
                AND speed_edges_kmh = list_sort(speed_edges_kmh)))
        AND (weights IS NULL OR (len(weights) = 5 AND list_count(weights) = 5))
    QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
profiles AS (
    SELECT *, 'before' AS moment FROM zone_profiles
    UNION ALL BY NAME
    SELECT *, 'after' AS moment FROM zone_profiles ANTI JOIN winners USING (athlete_id)
    UNION ALL BY NAME
    SELECT *, 'after' AS moment FROM winners
),
athletes AS (SELECT DISTINCT athlete_id, unnest(['before', 'after']) AS moment FROM activities),
settings AS (
    SELECT athlete_id, moment,
        if(len(hr_edges) = 6 AND len(list_distinct(hr_edges)) = 6
            AND hr_edges = list_sort(hr_edges), hr_edges, [0, 153, 173, 188, 195, 204]) AS e,
        if(len(speed_edges_kmh) = 6 AND len(list_distinct(speed_edges_kmh)) = 6
            AND speed_edges_kmh = list_sort(speed_edges_kmh),
            speed_edges_kmh, [0, 13, 16, 19, 21, 30]) AS s,
        if(len(weights) = 5 AND list_count(weights) = 5, weights, [1, 2, 3, 4, 5]) AS w
    FROM athletes LEFT JOIN profiles USING (athlete_id, moment)
),
rated AS (
    SELECT athlete_id, moment, start_time_gmt::DATE AS day,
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
    SELECT athlete_id, moment, week_start, zone::INTEGER AS zone,
        coalesce(sum(delta_m) FILTER (kmh >= s[zone] AND kmh < s[zone + 1]), 0) / 1000 AS km
    FROM shown JOIN settings USING (athlete_id), range(1, 6) AS zones(zone)
    GROUP BY ALL
),
reports(athlete_id, moment, report, report_date, zone, value) AS (
    SELECT athlete_id, moment, 'daily_stress', day, 0, sum(units) / 6000 FROM rated GROUP BY ALL
    UNION ALL
    SELECT athlete_id, moment, 'zone_minutes', day, zone::INTEGER, count_if(hr_zone = zone) / 60
    FROM rated, range(1, 6) AS zones(zone)
    GROUP BY ALL
    UNION ALL
    SELECT athlete_id, moment, 'weekly_km', week_start, zone, km FROM volume
)
SELECT athlete_id, report, report_date, zone,
    max(value) FILTER (moment = 'before') AS value_before,
    max(value) FILTER (moment = 'after') AS value_after
FROM reports
GROUP BY ALL
