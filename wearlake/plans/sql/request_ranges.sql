-- Dataset range ids and metrics each logged run must fetch.
WITH metrics AS (
    SELECT run_id, window_start, window_end,
           unnest(CASE WHEN data_types IS NULL THEN ['steps', 'heart_rate', 'sleep']
                       ELSE list_distinct(data_types) END) AS data_type
    FROM refresh_runs
)
SELECT run_id, data_type,
       CAST(epoch_us(window_start) * 1000 AS VARCHAR) || '-' || CAST(epoch_us(window_end) * 1000 AS VARCHAR) AS dataset_id,
       epoch_us(window_start) * 1000 AS range_start_ns, epoch_us(window_end) * 1000 AS range_end_ns
FROM metrics
