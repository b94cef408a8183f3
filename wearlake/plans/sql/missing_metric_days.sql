-- Person-days in each active span missing steps, heart rate or sleep.
WITH d AS (
    SELECT subject_id, (start_time AT TIME ZONE 'UTC')::DATE AS date,
           bool_or(data_type = 'steps') AS has_steps,
           bool_or(data_type = 'heart_rate') AS has_heart_rate,
           bool_or(data_type = 'sleep') AS has_sleep
    FROM fitness_raw
    GROUP BY ALL
), spans AS (
    SELECT subject_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM d GROUP BY subject_id
)
SELECT s.subject_id, s.date, coalesce(d.has_steps, false) AS has_steps,
       coalesce(d.has_heart_rate, false) AS has_heart_rate, coalesce(d.has_sleep, false) AS has_sleep
FROM spans s LEFT JOIN d USING (subject_id, date)
WHERE NOT (coalesce(d.has_steps, false) AND coalesce(d.has_heart_rate, false) AND coalesce(d.has_sleep, false))
