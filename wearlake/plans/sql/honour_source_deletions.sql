-- Points that no later response of their stream has replaced; the one fetched last per measurement.
WITH responses AS (
    SELECT *, split_part(dataset_id, '-', 1)::HUGEINT AS low, split_part(dataset_id, '-', 2)::HUGEINT AS high
    FROM dataset_responses
),
points AS (
    SELECT subject_id, data_type, data_source_id, fetched_at, response_id, unnest(point) AS p FROM responses
),
timed AS (
    SELECT *, p.startTimeNanos::BIGINT AS nanos FROM points WHERE p.startTimeNanos IS NOT NULL
),
kept AS (
    SELECT subject_id, data_type, response_id, fetched_at,
           make_timestamp((nanos + 500) // 1000) AS start_time,
           make_timestamp((p.endTimeNanos::BIGINT + 500) // 1000) AS end_time,
           coalesce(CASE WHEN data_type = 'heart_rate' THEN p.value[1].fpVal ELSE p.value[1].intVal::DOUBLE END, 0) AS value
    FROM timed t
    WHERE NOT EXISTS (
        SELECT 1 FROM responses r
        WHERE r.subject_id = t.subject_id AND r.data_type = t.data_type AND r.data_source_id = t.data_source_id
          AND r.low <= t.nanos AND t.nanos < r.high
          AND (r.fetched_at > t.fetched_at OR (r.fetched_at = t.fetched_at AND r.response_id > t.response_id)))
)
SELECT subject_id, data_type, start_time, end_time, value, fetched_at AS extracted_at
FROM kept
QUALIFY row_number() OVER (
    PARTITION BY subject_id, data_type, start_time
    ORDER BY fetched_at DESC, response_id DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) = 1
