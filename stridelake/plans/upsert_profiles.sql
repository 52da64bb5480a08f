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
winners AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT athlete_id, full_name, hr_edges, speed_edges_kmh, weights, edit_id,
    if(athlete_id IN (SELECT athlete_id FROM zone_profiles), 'updated', 'inserted') AS action
FROM winners
UNION ALL
SELECT athlete_id, full_name, hr_edges, speed_edges_kmh, weights, NULL, 'kept'
FROM zone_profiles ANTI JOIN winners USING (athlete_id)
