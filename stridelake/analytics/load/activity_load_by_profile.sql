WITH checked AS (
    SELECT *,
        (len(hr_edges) = 6 AND len(list_distinct(hr_edges)) = 6
            AND hr_edges = list_sort(hr_edges)) IS TRUE AS own_edges,
        (len(weights) = 5 AND list_count(weights) = 5) IS TRUE AS own_weights
    FROM activities LEFT JOIN zone_profiles USING (athlete_id)
),
settings AS (
    SELECT *, if(own_edges, hr_edges, [0, 153, 173, 188, 195, 204]) AS e,
        if(own_weights, weights, [1, 2, 3, 4, 5]) AS w
    FROM checked
)
SELECT athlete_id, activity_id, own_edges, own_weights,
    sum(CASE
        WHEN heart_rate >= e[1] AND heart_rate <= e[2] THEN w[1]
        WHEN heart_rate > e[2] AND heart_rate <= e[3] THEN w[2]
        WHEN heart_rate > e[3] AND heart_rate <= e[4] THEN w[3]
        WHEN heart_rate > e[4] AND heart_rate <= e[5] THEN w[4]
        WHEN heart_rate > e[5] AND heart_rate <= e[6] THEN w[5]
        WHEN heart_rate IS NOT NULL THEN 0
    END) / 60 AS ztrimp
FROM settings LEFT JOIN records USING (athlete_id, activity_id)
GROUP BY ALL
