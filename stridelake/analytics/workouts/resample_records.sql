WITH timed AS (
    SELECT *, date_diff('second', timestamp, lead(timestamp) OVER w) AS gap,
        lead(distance) OVER w AS next_distance, lead(speed) OVER w AS next_speed,
        lead(altitude) OVER w AS next_altitude
    FROM records
    WHERE timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY athlete_id, activity_id ORDER BY timestamp)
)
SELECT athlete_id, activity_id, timestamp, heart_rate, cadence, power, distance, speed, altitude,
    false AS is_filled
FROM timed
UNION ALL
SELECT athlete_id, activity_id, timestamp + to_seconds(step), heart_rate, cadence, power,
    distance + (next_distance - distance) * step / gap,
    speed + (next_speed - speed) * step / gap,
    altitude + (next_altitude - altitude) * step / gap,
    true
FROM (SELECT *, unnest(range(1, gap)) AS step FROM timed WHERE gap <= 30)
