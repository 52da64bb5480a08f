WITH occurrences AS (
    SELECT athlete_id, file_name, message_type, unnest(fields, recursive := true)
    FROM (SELECT DISTINCT * FROM activity_messages)
),
numbered AS (
    SELECT *,
        CASE WHEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN value::DOUBLE END AS number
    FROM occurrences
    WHERE message_type IS NOT NULL AND name IS NOT NULL
)
SELECT message_type, name AS field_name, count(*) AS occurrences,
    count(DISTINCT (athlete_id, file_name)) AS file_count, count(*) - count(value) AS null_values,
    count(DISTINCT value) AS distinct_values, min(number) AS min_number, max(number) AS max_number
FROM numbered
GROUP BY ALL
