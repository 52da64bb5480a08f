WITH windows AS (
    SELECT athlete_id, activity_id, min(heart_rate) OVER w AS level
    FROM records
    WHERE heart_rate BETWEEN 1 AND 254
    WINDOW w AS (
        PARTITION BY athlete_id, activity_id ORDER BY record_number::BIGINT RANGE 9 PRECEDING
    )
    QUALIFY count(*) OVER w = 10
),
highest AS (
    SELECT athlete_id, max(level) AS sustained_max_hr,
        arg_min(activity_id, (-level, activity_id)) AS activity_id
    FROM windows
    GROUP BY athlete_id
)
SELECT *,
    list_transform(
        [0, 153, 173, 188, 195, 204], lambda edge: (2 * edge * sustained_max_hr + 204) // 408
    ) AS hr_edges
FROM highest
