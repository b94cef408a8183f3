-- Latest start and extraction per person and metric, and how far that start is behind the log.
SELECT subject_id, data_type, max(start_time) AT TIME ZONE 'UTC' AS last_start_time,
       max(extracted_at) AT TIME ZONE 'UTC' AS last_extracted_at,
       ((SELECT epoch_us(max(extracted_at)) FROM fitness_raw) - epoch_us(max(start_time))) / 3600000000.0::DOUBLE AS hours_behind,
       count(*) AS rows
FROM fitness_raw
GROUP BY subject_id, data_type
