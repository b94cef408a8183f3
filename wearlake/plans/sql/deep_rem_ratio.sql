-- Deep-to-REM ratio per person and day.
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
stage_hours AS (
    SELECT subject_id, day AS date, sleep_stage, sum(duration_hours) AS duration_hours
    FROM staged
    WHERE data_type = 'sleep'
    GROUP BY subject_id, day, sleep_stage
),
d AS (
    SELECT subject_id, date,
           coalesce(sum(duration_hours) FILTER (WHERE sleep_stage = 'deep'), 0) AS deep_hours,
           coalesce(sum(duration_hours) FILTER (WHERE sleep_stage = 'rem'), 0) AS rem_hours
    FROM stage_hours GROUP BY subject_id, date
)
SELECT subject_id, date, deep_hours, rem_hours,
       CASE WHEN rem_hours <> 0 THEN deep_hours / rem_hours END AS ratio
FROM d
