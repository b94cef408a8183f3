-- Daily report by the calendar day of the person's own zone.
WITH staged AS (
    SELECT * FROM fitness_raw
    QUALIFY row_number() OVER (PARTITION BY subject_id, data_type, start_time
        ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) = 1
),
placed AS (
    SELECT s.*, (start_time AT TIME ZONE coalesce(z.name, 'UTC'))::DATE AS date
    FROM staged s LEFT JOIN subjects p USING (subject_id)
    LEFT JOIN (SELECT DISTINCT name FROM pg_timezone_names() WHERE name LIKE '%/%') z ON z.name = p.time_zone
)
SELECT subject_id, date, data_type,
       CASE WHEN data_type = 'heart_rate' THEN avg(value)
            WHEN data_type = 'sleep' THEN sum(date_sub('minute', start_time, end_time)) / 60.0::DOUBLE
            ELSE sum(value) END AS metric_value
FROM placed GROUP BY subject_id, date, data_type
