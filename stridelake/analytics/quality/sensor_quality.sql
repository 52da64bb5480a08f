WITH compared AS (
    SELECT *, coalesce(heart_rate, 0) = 0 AS is_missing,
        distance < lag(distance) OVER w AS distance_fell,
        timestamp < lag(timestamp) OVER w AS time_fell,
        count(nullif(heart_rate, 0)) OVER w AS readings_so_far
    FROM records
    WINDOW w AS (PARTITION BY athlete_id, activity_id ORDER BY record_number)
),
dropouts AS (
    SELECT *,
        sum(is_missing::INT) OVER (PARTITION BY athlete_id, activity_id, readings_so_far) AS dropout
    FROM compared
)
SELECT athlete_id, activity_id, count(*) AS samples, count(*) FILTER (is_missing) AS missing_hr,
    count(*) FILTER (heart_rate > 204) AS high_hr,
    count(*) FILTER (speed * 3.6 >= 30) AS high_speed,
    count(*) FILTER (distance_fell) AS distance_back, count(*) FILTER (time_fell) AS time_back,
    max(dropout)::BIGINT AS longest_dropout
FROM dropouts
GROUP BY ALL
