-- Rows of two people in each stored table, and of everybody else.
WITH staged AS (
    SELECT * FROM fitness_raw
    QUALIFY row_number() OVER (PARTITION BY subject_id, data_type, start_time
        ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) = 1
),
days AS (
    SELECT *, (start_time AT TIME ZONE 'UTC')::DATE AS date FROM staged
),
stored AS (
    SELECT 'fitness_raw' AS table_name, subject_id FROM fitness_raw
    UNION ALL SELECT 'dataset_responses', subject_id FROM dataset_responses
    UNION ALL SELECT 'source_catalogs', subject_id FROM source_catalogs
    UNION ALL SELECT 'subjects', subject_id FROM subjects
    UNION ALL SELECT 'staged', subject_id FROM staged
    UNION ALL SELECT 'daily', subject_id FROM (SELECT DISTINCT subject_id, date, data_type FROM days)
    UNION ALL SELECT 'weekly', subject_id FROM (SELECT DISTINCT subject_id, date_trunc('week', date), data_type FROM days)
    UNION ALL SELECT 'sleep_stages', subject_id FROM (
        SELECT DISTINCT subject_id, date, CASE WHEN value IN (1, 2, 3, 4, 5, 6) THEN value END FROM days WHERE data_type = 'sleep')
)
SELECT table_name, count(*) FILTER (gone) AS rows_removed, count(*) FILTER (NOT gone) AS rows_left
FROM (SELECT table_name, coalesce(subject_id IN (4100000000007, 4100000001003), FALSE) AS gone FROM stored)
GROUP BY table_name
