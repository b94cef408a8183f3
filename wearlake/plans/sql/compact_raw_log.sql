-- Raw log settled by 2026-03-15: latest versions up to then, every distinct later row.
SELECT subject_id, data_type, value, start_time, end_time, extracted_at FROM (
    SELECT * FROM fitness_raw WHERE extracted_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY subject_id, data_type, start_time
        ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) = 1)
UNION ALL
SELECT DISTINCT subject_id, data_type, value, start_time, end_time, extracted_at FROM fitness_raw
WHERE extracted_at > TIMESTAMPTZ '2026-03-15 00:00:00+00'
