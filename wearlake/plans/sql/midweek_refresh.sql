-- Week of 2026-02-02: 2026-02-05 restaged from all rows, the other days as known before 2026-02-06.
WITH early_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY subject_id, data_type, start_time
        ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM fitness_raw
    WHERE ((start_time >= TIMESTAMPTZ '2026-02-02 00:00:00+00' AND start_time < TIMESTAMPTZ '2026-02-05 00:00:00+00') OR (start_time >= TIMESTAMPTZ '2026-02-06 00:00:00+00' AND start_time < TIMESTAMPTZ '2026-02-09 00:00:00+00')) AND extracted_at < TIMESTAMPTZ '2026-02-06 00:00:00+00'
),
early AS (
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
    FROM early_ranked
    WHERE rn = 1
),
redone_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY subject_id, data_type, start_time
        ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM fitness_raw
    WHERE start_time >= TIMESTAMPTZ '2026-02-05 00:00:00+00' AND start_time < TIMESTAMPTZ '2026-02-06 00:00:00+00'
),
redone AS (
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
    FROM redone_ranked
    WHERE rn = 1
),
staged AS (SELECT * FROM early UNION ALL SELECT * FROM redone),
weekly AS (
    SELECT subject_id, date_trunc('week', day)::DATE AS week_start, data_type,
           CASE WHEN data_type = 'heart_rate' THEN avg(value)
                WHEN data_type = 'sleep' THEN sum(duration_hours) / count(DISTINCT day)
                ELSE sum(value) END AS metric_value
    FROM staged
    GROUP BY subject_id, date_trunc('week', day)::DATE, data_type
)
SELECT * FROM weekly WHERE week_start = DATE '2026-02-02'
