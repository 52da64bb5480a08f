WITH accepted AS (
    SELECT DISTINCT *
    FROM profile_edits
    WHERE (hr_edges IS NULL
            OR (len(hr_edges) = 6 AND len(list_distinct(hr_edges)) = 6
                AND hr_edges = list_sort(hr_edges)))
        AND (speed_edges_kmh IS NULL
            OR (len(speed_edges_kmh) = 6 AND len(list_distinct(speed_edges_kmh)) = 6
                AND speed_edges_kmh = list_sort(speed_edges_kmh)))
        AND (weights IS NULL OR (len(weights) = 5 AND list_count(weights) = 5))
),
in_force AS (
    SELECT a.athlete_id, a.activity_id, e.edit_id,
        if(e.edit_id IS NULL, p.hr_edges, e.hr_edges) AS hr_edges,
        if(e.edit_id IS NULL, p.weights, e.weights) AS weights
    FROM activities AS a
    LEFT JOIN zone_profiles AS p ON p.athlete_id = a.athlete_id
    LEFT JOIN accepted AS e ON e.athlete_id = a.athlete_id AND e.edited_at <= a.start_time_gmt
    QUALIFY row_number() OVER (
        PARTITION BY a.athlete_id, a.activity_id ORDER BY e.edited_at DESC, e.edit_id DESC
    ) = 1
),
checked AS (
    SELECT *,
        (len(hr_edges) = 6 AND len(list_distinct(hr_edges)) = 6
            AND hr_edges = list_sort(hr_edges)) IS TRUE AS own_edges,
        (len(weights) = 5 AND list_count(weights) = 5) IS TRUE AS own_weights
    FROM in_force
),
settings AS (
    SELECT *, if(own_edges, hr_edges, [0, 153, 173, 188, 195, 204]) AS e,
        if(own_weights, weights, [1, 2, 3, 4, 5]) AS w
    FROM checked
)
SELECT athlete_id, activity_id, edit_id,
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
