WITH RECURSIVE spans AS (
    SELECT athlete_id, activity_id, epoch(start_time_gmt) AS opens, total_elapsed_time_s AS seconds
    FROM activities
    WHERE start_time_gmt IS NOT NULL AND total_elapsed_time_s > 0
),
links AS MATERIALIZED (
    SELECT athlete_id, a.activity_id, b.activity_id AS other_id
    FROM spans AS a JOIN spans AS b USING (athlete_id)
    WHERE b.opens - a.opens < a.seconds AND a.opens - b.opens < b.seconds
),
connected AS (
    SELECT * FROM links
    UNION
    SELECT c.athlete_id, c.activity_id, l.other_id
    FROM connected AS c
    JOIN links AS l ON l.athlete_id = c.athlete_id AND l.activity_id = c.other_id
)
SELECT c.athlete_id, c.activity_id, min(other_id) AS group_id, count(*) AS group_size,
    arg_min(other_id, (-seconds, other_id)) = c.activity_id AS is_primary
FROM connected AS c JOIN spans AS s ON s.athlete_id = c.athlete_id AND s.activity_id = c.other_id
GROUP BY c.athlete_id, c.activity_id
HAVING count(*) > 1
