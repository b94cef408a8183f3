-- Measurements whose last covering run since the last full refresh did not see their latest version.
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, run_id) AS seq FROM refresh_runs
),
live AS (
    SELECT * FROM ordered WHERE seq >= coalesce((SELECT max(seq) FROM ordered WHERE full_refresh), 0)
),
keys AS (
    SELECT DISTINCT subject_id, data_type, start_time FROM fitness_raw WHERE data_type IN ('steps', 'heart_rate', 'sleep')
),
known AS (
    SELECT k.subject_id, k.data_type, k.start_time, max(r.requested_at) AS known_by
    FROM keys k LEFT JOIN live r
      ON k.start_time >= r.window_start AND k.start_time < r.window_end
     AND list_contains(coalesce(r.data_types, ['steps', 'heart_rate', 'sleep']), k.data_type)
    GROUP BY ALL
),
ranked AS (
    SELECT r.*, known_by, row_number() OVER w AS rank, row_number() OVER (PARTITION BY r.subject_id, r.data_type, r.start_time,
        coalesce(r.extracted_at <= known_by, FALSE) ORDER BY r.extracted_at DESC, r.end_time DESC NULLS LAST, r.value DESC NULLS LAST) AS seen_rank
    FROM fitness_raw r JOIN known k ON r.subject_id IS NOT DISTINCT FROM k.subject_id AND r.data_type = k.data_type AND r.start_time = k.start_time
    WINDOW w AS (PARTITION BY r.subject_id, r.data_type, r.start_time
        ORDER BY r.extracted_at DESC, r.end_time DESC NULLS LAST, r.value DESC NULLS LAST)
),
compared AS (
    SELECT f.subject_id, f.data_type, f.start_time, s.extracted_at IS NULL AS missing,
           s.extracted_at IS DISTINCT FROM f.extracted_at OR s.end_time IS DISTINCT FROM f.end_time OR s.value IS DISTINCT FROM f.value AS differs
    FROM (SELECT * FROM ranked WHERE rank = 1) f
    LEFT JOIN (SELECT * FROM ranked WHERE extracted_at <= known_by AND seen_rank = 1) s
      ON f.subject_id IS NOT DISTINCT FROM s.subject_id AND f.data_type = s.data_type AND f.start_time = s.start_time
)
SELECT data_type, (start_time AT TIME ZONE 'UTC')::DATE AS date, count(*) FILTER (missing) AS missing,
       count(*) FILTER (NOT missing) AS outdated, count(DISTINCT subject_id) AS subjects
FROM compared WHERE differs GROUP BY ALL
