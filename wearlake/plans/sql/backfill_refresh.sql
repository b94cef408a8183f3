-- All three reports over [2026-01-28, 2026-02-25) in one long table.
WITH staged_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY subject_id, data_type, start_time
        ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM fitness_raw
    WHERE start_time >= TIMESTAMPTZ '2026-01-28 00:00:00+00' AND start_time < TIMESTAMPTZ '2026-02-25 00:00:00+00'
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
stage_hours AS (
    SELECT subject_id, day AS date, sleep_stage, sum(duration_hours) AS duration_hours
    FROM staged
    WHERE data_type = 'sleep'
    GROUP BY subject_id, day, sleep_stage
)
SELECT 'daily' AS report, subject_id, date AS period, data_type AS label, metric_value AS value FROM daily
UNION ALL
SELECT 'weekly', subject_id, week_start, data_type, metric_value FROM weekly
UNION ALL
SELECT 'sleep_stages', subject_id, date, sleep_stage, duration_hours FROM stage_hours
