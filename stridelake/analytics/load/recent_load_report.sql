WITH zoned AS (
    SELECT athlete_id, activity_id,
        CASE
            WHEN heart_rate BETWEEN 0 AND 153 THEN 1
            WHEN heart_rate BETWEEN 154 AND 173 THEN 2
            WHEN heart_rate BETWEEN 174 AND 188 THEN 3
            WHEN heart_rate BETWEEN 189 AND 195 THEN 4
            WHEN heart_rate BETWEEN 196 AND 204 THEN 5
            ELSE 0
        END AS zone
    FROM records
    WHERE heart_rate IS NOT NULL
),
minutes AS (
    SELECT athlete_id, activity_id, sum(zone) / 60 AS ztrimp,
        count(*) FILTER (zone = 1) / 60 AS z1_min,
        count(*) FILTER (zone = 2) / 60 AS z2_min,
        count(*) FILTER (zone = 3) / 60 AS z3_min,
        count(*) FILTER (zone = 4) / 60 AS z4_min,
        count(*) FILTER (zone = 5) / 60 AS z5_min
    FROM zoned
    GROUP BY ALL
)
SELECT athlete_id, activity_id,
    row_number() OVER (
        PARTITION BY athlete_id ORDER BY start_time_gmt DESC NULLS LAST, activity_id DESC
    )::INT AS recency_rank,
    start_time_gmt, sport, distance_m, ztrimp, z1_min, z2_min, z3_min, z4_min, z5_min
FROM activities LEFT JOIN minutes USING (athlete_id, activity_id)
QUALIFY recency_rank <= 10
