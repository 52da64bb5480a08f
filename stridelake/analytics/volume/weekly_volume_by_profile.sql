WITH steps AS (
    SELECT athlete_id, activity_id, record_number, timestamp,
        date_trunc('week', timestamp)::DATE AS week_start, speed * 3.6 AS speed_kmh,
        coalesce(distance - lag(distance) OVER (
            PARTITION BY athlete_id, activity_id ORDER BY timestamp NULLS LAST, record_number
        ), 0) AS delta_m
    FROM records JOIN activities USING (athlete_id, activity_id)
    WHERE sport = 'running'
),
with_edges AS (
    SELECT *,
        CASE WHEN (len(speed_edges_kmh) = 6 AND len(list_distinct(speed_edges_kmh)) = 6
                AND speed_edges_kmh = list_sort(speed_edges_kmh))
            THEN speed_edges_kmh ELSE [0, 13, 16, 19, 21, 30] END AS edges
    FROM steps LEFT JOIN zone_profiles USING (athlete_id)
    WHERE week_start IS NOT NULL
)
SELECT athlete_id, week_start, z::INT AS zone, edges[z] AS low_kmh, edges[z + 1] AS high_kmh,
    coalesce(sum(delta_m) FILTER (speed_kmh >= edges[z] AND speed_kmh < edges[z + 1]), 0) / 1000
        AS distance_km
FROM with_edges, range(1, 6) AS zones(z)
GROUP BY ALL
