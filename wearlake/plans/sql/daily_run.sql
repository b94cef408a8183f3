-- Raw log plus responses fetched before 2026-03-11 06:00 (tagged with that time), staged over 2026-03-10.
WITH landed AS (
    SELECT r.subject_id, r.data_type,
           CASE WHEN r.data_type = 'heart_rate' THEN coalesce(p.value[1].fpVal, 0)
                ELSE coalesce(CAST(p.value[1].intVal AS DOUBLE), 0) END AS value,
           make_timestamp(CAST((TRY_CAST(p.startTimeNanos AS HUGEINT) + 500) // 1000 AS BIGINT)) AS start_time,
           make_timestamp(CAST((TRY_CAST(p.endTimeNanos AS HUGEINT) + 500) // 1000 AS BIGINT)) AS end_time
    FROM (SELECT subject_id, data_type, unnest(point) AS p FROM dataset_responses WHERE fetched_at < TIMESTAMPTZ '2026-03-11 06:00:00+00') r
),
raw_log AS (
    SELECT subject_id, data_type, value, start_time, end_time, extracted_at FROM fitness_raw
    UNION ALL
    SELECT subject_id, data_type, value, start_time AT TIME ZONE 'UTC', end_time AT TIME ZONE 'UTC',
           TIMESTAMPTZ '2026-03-11 06:00:00+00'
    FROM landed
),
staged_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY subject_id, data_type, start_time
        ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM raw_log
    WHERE start_time >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND start_time < TIMESTAMPTZ '2026-03-11 00:00:00+00'
),
staged AS (
    SELECT subject_id, data_type, start_time, end_time,
           date_sub('minute', start_time, end_time) / 60.0::DOUBLE AS duration_hours,
           CAST(value AS DOUBLE) AS value, extracted_at,
           CASE WHEN data_type = 'sleep' AND value = 1 THEN 'awake'
                WHEN data_type = 'sleep' AND value = 2 THEN 'sleep'
                WHEN data_type = 'sleep' AND value = 3 THEN 'out_of_bed'
                WHEN data_type = 'sleep' AND value = 4 THEN 'light'
                WHEN data_type = 'sleep' AND value = 5 THEN 'deep'
                WHEN data_type = 'sleep' AND value = 6 THEN 'rem'
           END AS sleep_stage,
           (start_time AT TIME ZONE 'UTC')::DATE AS day
    FROM staged_ranked
    WHERE rn = 1
)
SELECT subject_id, data_type, start_time AT TIME ZONE 'UTC' AS start_time,
       end_time AT TIME ZONE 'UTC' AS end_time, duration_hours, value,
       extracted_at AT TIME ZONE 'UTC' AS extracted_at, sleep_stage
FROM staged
