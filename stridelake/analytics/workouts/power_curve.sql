WITH timed AS (
    SELECT athlete_id, activity_id, sport, epoch(timestamp)::BIGINT AS moment, power
    FROM records JOIN activities USING (athlete_id, activity_id)
    WHERE sport IN ('running', 'cycling') AND timestamp IS NOT NULL
),
grid AS (
    SELECT athlete_id, activity_id, sport,
        unnest(generate_series(min(moment), max(moment))) AS moment
    FROM timed
    GROUP BY athlete_id, activity_id, sport
),
held AS (
    SELECT g.*, if(g.moment - t.moment <= 30, coalesce(t.power, 0), 0) AS watts
    FROM grid AS g
    ASOF JOIN timed AS t
        ON t.athlete_id = g.athlete_id AND t.activity_id = g.activity_id AND g.moment >= t.moment
),
windows AS (
    SELECT athlete_id, activity_id, sport, duration_s, sum(watts) OVER w AS joules
    FROM held, (VALUES (5), (60), (300), (1200)) AS durations(duration_s)
    WINDOW w AS (
        PARTITION BY athlete_id, activity_id, duration_s ORDER BY moment
        ROWS duration_s - 1 PRECEDING
    )
    QUALIFY count(*) OVER w = duration_s AND joules > 0
)
SELECT athlete_id, sport, duration_s, max(joules) / duration_s AS best_power,
    arg_min(activity_id, (-joules, activity_id)) AS activity_id
FROM windows
GROUP BY athlete_id, sport, duration_s
