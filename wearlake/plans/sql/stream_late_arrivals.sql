-- Raw rows extracted at or after midnight of start day + 4 days, with their lag.
SELECT subject_id, data_type, value, start_time AT TIME ZONE 'UTC' AS start_time,
       end_time AT TIME ZONE 'UTC' AS end_time, extracted_at AT TIME ZONE 'UTC' AS extracted_at,
       CAST(date_diff('day', (start_time AT TIME ZONE 'UTC')::DATE, (extracted_at AT TIME ZONE 'UTC')::DATE) AS INTEGER) AS lag_days
FROM fitness_raw
WHERE (extracted_at AT TIME ZONE 'UTC') >= (start_time AT TIME ZONE 'UTC')::DATE + INTERVAL 4 DAY
