-- Daily figures outside the range of the same person's figures of the 28 dates before.
WITH staged AS (
    SELECT *, (start_time AT TIME ZONE 'UTC')::DATE AS day
    FROM fitness_raw
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, data_type, start_time
        ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) = 1
),
figures AS (
    SELECT subject_id, day AS date, data_type,
           CASE data_type
                WHEN 'heart_rate' THEN min(value) FILTER (WHERE value > 0 AND NOT isnan(value))
                WHEN 'sleep' THEN sum(date_sub('minute', start_time, end_time))::DOUBLE
                ELSE sum(value) FILTER (WHERE NOT isnan(value)) END AS value
    FROM staged
    WHERE data_type IN ('heart_rate', 'sleep', 'steps')
    GROUP BY subject_id, day, data_type
)
SELECT f.subject_id, f.date, f.data_type, f.value, min(b.value) AS usual_low, max(b.value) AS usual_high,
       CASE WHEN f.value < min(b.value) THEN 'low' ELSE 'high' END AS direction
FROM figures f
JOIN figures b ON b.subject_id = f.subject_id AND b.data_type = f.data_type
              AND b.date BETWEEN f.date - 28 AND f.date - 1 AND b.value IS NOT NULL
WHERE f.value IS NOT NULL
GROUP BY f.subject_id, f.date, f.data_type, f.value
HAVING count(*) >= 7 AND (f.value < min(b.value) OR f.value > max(b.value))
