-- Staged table after three scheduled runs; steps are in the first one only.
WITH runs(run_time, metrics) AS (VALUES
    (TIMESTAMPTZ '2026-03-10 07:00:00+00', ['steps', 'heart_rate', 'sleep']),
    (TIMESTAMPTZ '2026-03-11 07:00:00+00', ['heart_rate', 'sleep']),
    (TIMESTAMPTZ '2026-03-12 07:00:00+00', ['heart_rate', 'sleep'])
),
taken AS (
    SELECT r.response_id, min(run_time) AS extracted_at
    FROM dataset_responses r JOIN runs ON fetched_at < run_time AND list_contains(metrics, data_type)
    GROUP BY ALL
),
raw_log AS (
    SELECT subject_id, data_type, extracted_at,
           CASE WHEN data_type = 'heart_rate' THEN coalesce(p.value[1].fpVal, 0)
                ELSE coalesce(CAST(p.value[1].intVal AS DOUBLE), 0) END AS value,
           make_timestamp(CAST((TRY_CAST(p.startTimeNanos AS HUGEINT) + 500) // 1000 AS BIGINT)) AS start_time,
           make_timestamp(CAST((TRY_CAST(p.endTimeNanos AS HUGEINT) + 500) // 1000 AS BIGINT)) AS end_time
    FROM (SELECT subject_id, data_type, extracted_at, unnest(point) AS p
          FROM dataset_responses JOIN taken USING (response_id))
),
swept AS (
    -- Each run restages the 14 days before its own date; days that leave this window keep their last staging.
    SELECT raw_log.*, run_time
    FROM raw_log JOIN runs ON list_contains(metrics, data_type) AND extracted_at <= run_time
     AND start_time >= date_trunc('day', run_time AT TIME ZONE 'UTC') - INTERVAL 14 DAYS
     AND start_time < date_trunc('day', run_time AT TIME ZONE 'UTC')
)
SELECT subject_id, data_type, start_time, end_time, date_sub('minute', start_time, end_time) / 60.0::DOUBLE AS duration_hours,
       value, extracted_at,
       CASE WHEN data_type = 'sleep' AND value BETWEEN 1 AND 6
            THEN ['awake', 'sleep', 'out_of_bed', 'light', 'deep', 'rem'][CAST(value AS INT)] END AS sleep_stage
FROM swept
QUALIFY row_number() OVER (PARTITION BY subject_id, data_type, start_time
    ORDER BY run_time DESC, extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) = 1
