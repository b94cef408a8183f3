-- Active and sedentary days per person (5,000-step threshold).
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
)
SELECT subject_id, count(*) FILTER (WHERE metric_value >= 5000) AS active_days,
       count(*) FILTER (WHERE metric_value < 5000) AS sedentary_days
FROM daily WHERE data_type = 'steps'
GROUP BY subject_id
