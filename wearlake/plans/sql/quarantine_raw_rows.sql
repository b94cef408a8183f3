-- Every raw row with the first quarantine reason that applies.
SELECT subject_id, data_type, value, start_time AT TIME ZONE 'UTC' AS start_time,
       end_time AT TIME ZONE 'UTC' AS end_time, extracted_at AT TIME ZONE 'UTC' AS extracted_at,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN end_time IS NULL THEN 'null_end'
            WHEN value < 0 AND NOT isnan(value) THEN 'negative_value'
            WHEN end_time < start_time THEN 'end_before_start'
       END AS quarantine_reason
FROM fitness_raw
