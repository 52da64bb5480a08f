SELECT n.athlete_id, n.sleep_id,
    count(b.avg_overnight_hrv)::INT AS hrv_nights,
    CASE WHEN hrv_nights >= 7 THEN avg(b.avg_overnight_hrv) END AS hrv_baseline,
    CASE WHEN min(b.avg_overnight_hrv) < max(b.avg_overnight_hrv)
        THEN (n.avg_overnight_hrv - hrv_baseline) / stddev_samp(b.avg_overnight_hrv) END AS hrv_z,
    count(b.resting_heart_rate)::INT AS rhr_nights,
    CASE WHEN rhr_nights >= 7 THEN avg(b.resting_heart_rate) END AS rhr_baseline,
    CASE WHEN min(b.resting_heart_rate) < max(b.resting_heart_rate)
        THEN (n.resting_heart_rate - rhr_baseline) / stddev_samp(b.resting_heart_rate) END AS rhr_z
FROM sleep AS n
LEFT JOIN sleep AS b
    ON b.athlete_id = n.athlete_id AND b.sleep_id BETWEEN n.sleep_id - 28 AND n.sleep_id - 1
GROUP BY n.athlete_id, n.sleep_id, n.avg_overnight_hrv, n.resting_heart_rate
