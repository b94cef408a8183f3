-- Days from event to first arrival per metric.
WITH m AS (
    SELECT data_type,
           CAST(date_diff('day', (start_time AT TIME ZONE 'UTC')::DATE, (min(extracted_at) AT TIME ZONE 'UTC')::DATE) AS INTEGER) AS lag_days
    FROM fitness_raw
    GROUP BY subject_id, data_type, start_time
), c AS (
    SELECT data_type, lag_days, count(*) AS measurements FROM m GROUP BY data_type, lag_days
)
SELECT data_type, lag_days, measurements,
       measurements / sum(measurements) OVER (PARTITION BY data_type) AS share,
       sum(measurements) OVER (PARTITION BY data_type ORDER BY lag_days)
         / sum(measurements) OVER (PARTITION BY data_type) AS cumulative_share
FROM c
