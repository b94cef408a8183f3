-- Validation of logged refresh requests.
SELECT run_id,
       window_end <= window_start AS empty_window,
       CAST(coalesce(len(list_filter(data_types, lambda x: x IS NULL OR x NOT IN ('steps', 'heart_rate', 'sleep'))), 0) AS INTEGER) AS unknown_metrics,
       window_end <= window_start
         OR (data_types IS NOT NULL AND len(list_filter(data_types, lambda x: x IN ('steps', 'heart_rate', 'sleep'))) = 0) AS refreshes_nothing,
       (epoch_us(window_end) - epoch_us(window_start)) / 86400000000.0::DOUBLE AS window_days
FROM refresh_runs
