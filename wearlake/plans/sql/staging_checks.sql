-- Staged-table checks over staging of all rows.
WITH staged_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY subject_id, data_type, start_time
        ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM fitness_raw
    WHERE TRUE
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
),
c AS (
    SELECT count(*) FILTER (WHERE data_type IS NULL) AS a,
           count(*) FILTER (WHERE start_time IS NULL) AS b,
           count(*) FILTER (WHERE end_time IS NULL) AS c,
           count(*) FILTER (WHERE duration_hours < 0) AS d,
           count(*) FILTER (WHERE value < 0 AND NOT isnan(value)) AS e,
           count(*) - count(DISTINCT (subject_id, data_type, start_time)) AS f
    FROM staged
)
SELECT check_name, column_name, CAST(observed AS BIGINT) AS observed, CAST(0 AS BIGINT) AS expected,
       observed = 0 AS passed
FROM (
    SELECT 'not_null' AS check_name, 'data_type' AS column_name, a AS observed FROM c
    UNION ALL SELECT 'not_null', 'start_time', b FROM c
    UNION ALL SELECT 'not_null', 'end_time', c FROM c
    UNION ALL SELECT 'non_negative', 'duration_hours', d FROM c
    UNION ALL SELECT 'non_negative', 'value', e FROM c
    UNION ALL SELECT 'no_duplicate_records', 'subject_id,data_type,start_time', f FROM c
)
