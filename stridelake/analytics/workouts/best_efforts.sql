WITH points AS (
    SELECT athlete_id, activity_id, timestamp, round(distance * 100) AS cm
    FROM records JOIN activities USING (athlete_id, activity_id)
    WHERE sport = 'running' AND timestamp IS NOT NULL AND distance IS NOT NULL
),
from_each_point AS (
    SELECT a.athlete_id, a.activity_id, target_m, a.timestamp AS effort_start,
        date_diff('second', a.timestamp, min(b.timestamp)) AS best_seconds
    FROM points AS a
    JOIN points AS b
        ON b.athlete_id = a.athlete_id AND b.activity_id = a.activity_id
            AND b.timestamp > a.timestamp
    JOIN (VALUES (400), (1000), (5000), (10000)) AS targets(target_m)
        ON b.cm - a.cm >= 100 * target_m
    GROUP BY a.athlete_id, a.activity_id, target_m, a.timestamp
),
best AS (
    SELECT athlete_id, activity_id, target_m, best_seconds, effort_start
    FROM from_each_point
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, activity_id, target_m ORDER BY best_seconds, effort_start
    ) = 1
)
SELECT *,
    coalesce(best_seconds < min(best_seconds) OVER (
        PARTITION BY athlete_id, target_m ORDER BY activity_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS is_personal_best
FROM best
