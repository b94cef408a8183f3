-- Daily and weekly report checks over all rows.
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
daily AS (
    SELECT subject_id, day AS date, data_type,
           CASE WHEN data_type = 'heart_rate' THEN avg(value)
                WHEN data_type = 'sleep' THEN sum(duration_hours)
                ELSE sum(value) END AS metric_value
    FROM staged
    GROUP BY subject_id, day, data_type
),
weekly AS (
    SELECT subject_id, date_trunc('week', day)::DATE AS week_start, data_type,
           CASE WHEN data_type = 'heart_rate' THEN avg(value)
                WHEN data_type = 'sleep' THEN sum(duration_hours) / count(DISTINCT day)
                ELSE sum(value) END AS metric_value
    FROM staged
    GROUP BY subject_id, date_trunc('week', day)::DATE, data_type
),
checks AS (
    SELECT 'daily' AS table_name, 'non_negative' AS check_name, count(*) FILTER (WHERE metric_value < 0) AS observed FROM daily
    UNION ALL SELECT 'daily', 'key_not_null', count(*) FILTER (WHERE subject_id IS NULL OR date IS NULL OR data_type IS NULL) FROM daily
    UNION ALL SELECT 'daily', 'key_unique', count(*) - count(DISTINCT (subject_id, date, data_type)) FROM daily
    UNION ALL SELECT 'weekly', 'non_negative', count(*) FILTER (WHERE metric_value < 0) FROM weekly
    UNION ALL SELECT 'weekly', 'key_not_null', count(*) FILTER (WHERE subject_id IS NULL OR week_start IS NULL OR data_type IS NULL) FROM weekly
    UNION ALL SELECT 'weekly', 'key_unique', count(*) - count(DISTINCT (subject_id, week_start, data_type)) FROM weekly
)
SELECT table_name, check_name, CAST(observed AS BIGINT) AS observed, CAST(0 AS BIGINT) AS expected,
       observed = 0 AS passed
FROM checks
