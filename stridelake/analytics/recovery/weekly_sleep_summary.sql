WITH nights AS (
    SELECT *, deep_sleep_seconds::BIGINT + light_sleep_seconds + rem_sleep_seconds AS staged
    FROM sleep
)
SELECT athlete_id, date_trunc('week', sleep_id)::DATE AS week_start, count(*) AS nights,
    avg(total_sleep_seconds) / 3600 AS avg_sleep_hours, avg(overall_score) AS avg_score,
    avg(avg_sleep_stress) AS avg_stress, avg(avg_overnight_hrv) AS avg_hrv,
    avg(resting_heart_rate) AS avg_resting_hr,
    sum(deep_sleep_seconds) FILTER (staged IS NOT NULL) / nullif(sum(staged), 0) AS deep_share,
    sum(light_sleep_seconds) FILTER (staged IS NOT NULL) / nullif(sum(staged), 0) AS light_share,
    sum(rem_sleep_seconds) FILTER (staged IS NOT NULL) / nullif(sum(staged), 0) AS rem_share
FROM nights
GROUP BY ALL
