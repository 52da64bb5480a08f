WITH documents AS (
    SELECT athlete_id, file_name, landed_at, if(json_valid(content), content, '{}') AS document
    FROM sleep_files
    WHERE starts_with(file_name, 'sleep_') AND ends_with(file_name, '.json')
),
extracted AS (
    SELECT *, json_extract_string(document, '$.dailySleepDTO.calendarDate') AS day,
        list_transform(json_extract(document, [
            '$.dailySleepDTO.sleepTimeSeconds',
            '$.dailySleepDTO.deepSleepSeconds',
            '$.dailySleepDTO.lightSleepSeconds',
            '$.dailySleepDTO.remSleepSeconds',
            '$.dailySleepDTO.awakeSleepSeconds',
            '$.dailySleepDTO.avgSleepStress',
            '$.dailySleepDTO.sleepScores.overall.value',
            '$.avgOvernightHrv',
            '$.restingHeartRate'
        ]), lambda value: if(
            isfinite(TRY_CAST(value::VARCHAR AS DOUBLE)), TRY_CAST(value::VARCHAR AS DOUBLE), NULL
        )) AS numbers
    FROM documents
),
landed AS (
    SELECT athlete_id, TRY_CAST(day AS DATE) AS sleep_id,
        TRY_CAST(trunc(numbers[1]) AS INT) AS total_sleep_seconds,
        TRY_CAST(trunc(numbers[2]) AS INT) AS deep_sleep_seconds,
        TRY_CAST(trunc(numbers[3]) AS INT) AS light_sleep_seconds,
        TRY_CAST(trunc(numbers[4]) AS INT) AS rem_sleep_seconds,
        TRY_CAST(trunc(numbers[5]) AS INT) AS awake_sleep_seconds,
        numbers[6] AS avg_sleep_stress,
        TRY_CAST(trunc(numbers[7]) AS INT) AS overall_score,
        numbers[8] AS avg_overnight_hrv,
        TRY_CAST(trunc(numbers[9]) AS INT) AS resting_heart_rate,
        file_name, landed_at
    FROM extracted
    WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND sleep_id IS NOT NULL
),
newest AS (
    SELECT * FROM landed
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, sleep_id ORDER BY landed_at DESC, file_name DESC
    ) = 1
),
compared AS (
    SELECT athlete_id, sleep_id,
        unnest([
            'total_sleep_seconds', 'deep_sleep_seconds', 'light_sleep_seconds',
            'rem_sleep_seconds', 'awake_sleep_seconds', 'avg_sleep_stress', 'overall_score',
            'avg_overnight_hrv', 'resting_heart_rate'
        ]) AS measure,
        unnest([
            s.total_sleep_seconds, s.deep_sleep_seconds, s.light_sleep_seconds,
            s.rem_sleep_seconds, s.awake_sleep_seconds, s.avg_sleep_stress, s.overall_score,
            s.avg_overnight_hrv, s.resting_heart_rate
        ]) AS stored_value,
        unnest([
            n.total_sleep_seconds, n.deep_sleep_seconds, n.light_sleep_seconds,
            n.rem_sleep_seconds, n.awake_sleep_seconds, n.avg_sleep_stress, n.overall_score,
            n.avg_overnight_hrv, n.resting_heart_rate
        ]) AS landed_value,
        file_name
    FROM sleep AS s JOIN newest AS n USING (athlete_id, sleep_id)
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM landed_value
