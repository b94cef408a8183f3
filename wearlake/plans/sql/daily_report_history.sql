-- The daily report staged anew for every extraction that brought rows of a person's day and metric.
WITH raw AS (
    SELECT DISTINCT *, (start_time AT TIME ZONE 'UTC')::DATE AS date FROM fitness_raw
),
moments AS (
    SELECT DISTINCT subject_id, date, data_type, extracted_at AS known_from FROM raw
),
known AS (
    SELECT r.*, m.known_from
    FROM moments m
    JOIN raw r ON r.subject_id = m.subject_id AND r.date = m.date AND r.data_type = m.data_type
              AND r.extracted_at <= m.known_from
    QUALIFY row_number() OVER (
        PARTITION BY r.subject_id, r.data_type, r.start_time, m.known_from
        ORDER BY r.extracted_at DESC, r.end_time DESC NULLS LAST, r.value DESC NULLS LAST) = 1
),
figures AS (
    SELECT subject_id, date, data_type, known_from, count(*) AS measurements,
           CASE data_type
                WHEN 'heart_rate' THEN avg(value)
                WHEN 'sleep' THEN sum(date_sub('minute', start_time, end_time)) / 60.0::DOUBLE
                ELSE sum(value) END AS metric_value
    FROM known
    GROUP BY subject_id, date, data_type, known_from
)
SELECT subject_id, date, data_type, known_from,
       lead(known_from) OVER (PARTITION BY subject_id, date, data_type ORDER BY known_from) AS known_until,
       measurements, metric_value
FROM figures
