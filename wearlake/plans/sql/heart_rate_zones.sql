-- Minutes per heart-rate zone, person and day; a sample holds until the next, for 5 minutes at most.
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
held AS (
    SELECT subject_id, day, value, least(300000000, coalesce(
               epoch_us(lead(start_time) OVER (PARTITION BY subject_id ORDER BY start_time)) - epoch_us(start_time),
               300000000)) AS micros
    FROM staged WHERE data_type = 'heart_rate' AND value > 0 AND NOT isnan(value)
)
SELECT subject_id, day AS date,
       CASE WHEN value >= 160 THEN 'peak' WHEN value >= 140 THEN 'vigorous' WHEN value >= 120 THEN 'moderate'
            WHEN value >= 100 THEN 'light' WHEN value >= 60 THEN 'normal' ELSE 'low' END AS zone,
       sum(micros) / 60000000.0::DOUBLE AS minutes
FROM held
GROUP BY ALL
