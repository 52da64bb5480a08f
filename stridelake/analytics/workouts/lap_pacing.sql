WITH paced AS (
    SELECT laps.*, 1000 * laps.total_timer_time_s / laps.distance_m AS pace
    FROM laps JOIN activities USING (athlete_id, activity_id)
    WHERE sport = 'running' AND laps.distance_m > 0 AND laps.total_timer_time_s > 0
)
SELECT id, athlete_id, activity_id, lap_number, lap_trigger, pace AS pace_s_per_km,
    pace / lag(pace) OVER in_order AS vs_previous,
    pace / (1000 * sum(total_timer_time_s) OVER whole / sum(distance_m) OVER whole) AS vs_activity,
    sum(distance_m) OVER in_order AS cumulative_m
FROM paced
WINDOW whole AS (PARTITION BY athlete_id, activity_id),
    in_order AS (PARTITION BY athlete_id, activity_id ORDER BY lap_number, id)
