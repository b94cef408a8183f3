-- Daily figures staged with and without the rows extracted on 2026-03-10.
WITH ranked AS (
    SELECT *, (start_time AT TIME ZONE 'UTC')::DATE AS date,
           (extracted_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-10' AS faulty,
           row_number() OVER (
               PARTITION BY subject_id, data_type, start_time
               ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) AS place,
           row_number() OVER (
               PARTITION BY subject_id, data_type, start_time, (extracted_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-10'
               ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) AS own_place
    FROM fitness_raw
),
old_rows AS (SELECT * FROM ranked WHERE place = 1),
new_rows AS (SELECT * FROM ranked WHERE NOT faulty AND own_place = 1),
figures AS (
    SELECT side, subject_id, date, data_type,
           CASE data_type
                WHEN 'heart_rate' THEN avg(value)
                WHEN 'sleep' THEN sum(date_sub('minute', start_time, end_time)) / 60.0::DOUBLE
                ELSE sum(value) END AS value
    FROM (SELECT 'old' AS side, * FROM old_rows UNION ALL SELECT 'new', * FROM new_rows)
    GROUP BY side, subject_id, date, data_type
),
touched AS (
    SELECT o.subject_id, o.date, o.data_type,
           count(*) FILTER (WHERE n.subject_id IS NULL) AS removed, count(n.subject_id) AS restored
    FROM old_rows o
    LEFT JOIN new_rows n USING (subject_id, data_type, start_time)
    WHERE o.faulty
    GROUP BY o.subject_id, o.date, o.data_type
)
SELECT t.*, o.value AS old_value, n.value AS new_value
FROM touched t
LEFT JOIN (FROM figures WHERE side = 'old') o USING (subject_id, date, data_type)
LEFT JOIN (FROM figures WHERE side = 'new') n USING (subject_id, date, data_type)
