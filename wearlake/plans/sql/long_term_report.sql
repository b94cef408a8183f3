-- Months and years from the measurements themselves.
WITH staged AS (
    SELECT * FROM fitness_raw
    QUALIFY row_number() OVER (PARTITION BY subject_id, data_type, start_time
        ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) = 1
),
days AS (
    SELECT subject_id, data_type, (start_time AT TIME ZONE 'UTC')::DATE AS date, sum(value) AS total, count(value) AS samples,
           sum(date_sub('minute', start_time, end_time)) / 60.0::DOUBLE AS hours,
           CASE WHEN data_type = 'heart_rate' THEN avg(value) WHEN data_type = 'sleep' THEN hours ELSE total END AS day_value
    FROM staged GROUP BY subject_id, data_type, date
)
SELECT subject_id, data_type, period, date_trunc(period, date)::DATE AS period_start, count(*) AS days,
       CASE WHEN data_type = 'heart_rate' THEN sum(total) / nullif(sum(samples), 0)
            WHEN data_type = 'sleep' THEN sum(hours) / count(*) ELSE sum(total) END AS metric_value,
       min(day_value) AS lowest_day, max(day_value) AS highest_day
FROM days, (VALUES ('month'), ('year')) p(period)
GROUP BY subject_id, data_type, period, period_start
