-- Landed points against the raw log per person, metric and day.
WITH landed AS (
    SELECT r.subject_id, r.data_type,
           CASE WHEN r.data_type = 'heart_rate' THEN coalesce(p.value[1].fpVal, 0)
                ELSE coalesce(CAST(p.value[1].intVal AS DOUBLE), 0) END AS value,
           make_timestamp(CAST((TRY_CAST(p.startTimeNanos AS HUGEINT) + 500) // 1000 AS BIGINT)) AS start_time,
           make_timestamp(CAST((TRY_CAST(p.endTimeNanos AS HUGEINT) + 500) // 1000 AS BIGINT)) AS end_time
    FROM (SELECT subject_id, data_type, unnest(point) AS p FROM dataset_responses) r
),
l AS (SELECT DISTINCT subject_id, data_type, start_time FROM landed WHERE start_time IS NOT NULL),
r AS (SELECT DISTINCT subject_id, data_type, start_time AT TIME ZONE 'UTC' AS start_time FROM fitness_raw),
b AS (
    SELECT coalesce(l.subject_id, r.subject_id) AS subject_id, coalesce(l.data_type, r.data_type) AS data_type,
           coalesce(l.start_time, r.start_time) AS start_time,
           l.start_time IS NOT NULL AS in_l, r.start_time IS NOT NULL AS in_r
    FROM l FULL OUTER JOIN r USING (subject_id, data_type, start_time)
)
SELECT subject_id, data_type, start_time::DATE AS date,
       count(*) FILTER (WHERE in_l) AS landed_starts, count(*) FILTER (WHERE in_r) AS raw_starts,
       count(*) FILTER (WHERE in_l AND NOT in_r) AS missing_in_raw
FROM b GROUP BY ALL
