-- Flattened response points tagged with run time 2026-04-20 06:00.
WITH landed AS (
    SELECT r.subject_id, r.data_type,
           CASE WHEN r.data_type = 'heart_rate' THEN coalesce(p.value[1].fpVal, 0)
                ELSE coalesce(CAST(p.value[1].intVal AS DOUBLE), 0) END AS value,
           make_timestamp(CAST((TRY_CAST(p.startTimeNanos AS HUGEINT) + 500) // 1000 AS BIGINT)) AS start_time,
           make_timestamp(CAST((TRY_CAST(p.endTimeNanos AS HUGEINT) + 500) // 1000 AS BIGINT)) AS end_time
    FROM (SELECT subject_id, data_type, unnest(point) AS p FROM dataset_responses) r
)
SELECT subject_id, data_type, value, start_time, end_time, TIMESTAMP '2026-04-20 06:00:00' AS extracted_at
FROM landed
