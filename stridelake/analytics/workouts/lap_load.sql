WITH assigned AS (
    SELECT l.id, r.athlete_id, r.record_number, r.heart_rate, r.speed, r.power,
        CASE
            WHEN heart_rate BETWEEN 0 AND 153 THEN 1
            WHEN heart_rate BETWEEN 154 AND 173 THEN 2
            WHEN heart_rate BETWEEN 174 AND 188 THEN 3
            WHEN heart_rate BETWEEN 189 AND 195 THEN 4
            WHEN heart_rate BETWEEN 196 AND 204 THEN 5
            ELSE 0
        END AS zone
    FROM records AS r
    JOIN laps AS l ON l.athlete_id = r.athlete_id AND l.activity_id = r.activity_id
        AND l.start_time_gmt <= r.timestamp
    QUALIFY row_number() OVER (
        PARTITION BY r.athlete_id, r.activity_id, r.record_number
        ORDER BY l.start_time_gmt DESC, l.id DESC
    ) = 1
)
SELECT id, athlete_id, activity_id, lap_number, count(record_number) AS samples,
    sum(zone) FILTER (heart_rate IS NOT NULL) / 60 AS ztrimp,
    avg(speed) * 3.6 AS avg_speed_kmh, avg(power) AS avg_power
FROM laps LEFT JOIN assigned USING (athlete_id, id)
GROUP BY ALL
