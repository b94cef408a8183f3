-- Heart-rate and sleep rows starting in February or March 2026.
SELECT subject_id, data_type, value, start_time AT TIME ZONE 'UTC' AS start_time,
       end_time AT TIME ZONE 'UTC' AS end_time, extracted_at AT TIME ZONE 'UTC' AS extracted_at
FROM fitness_raw
WHERE data_type IN ('heart_rate', 'sleep')
  AND start_time >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND start_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
