-- Runs of days that no response spans, or only ones fetched before late data had arrived.
WITH needed AS (
    SELECT subject_id, data_type, day::DATE AS day
    FROM (SELECT DISTINCT subject_id FROM subjects),
         unnest(['steps', 'heart_rate', 'sleep']) AS m(data_type),
         generate_series(DATE '2026-01-05', DATE '2026-04-05', INTERVAL 1 DAY) AS d(day)
),
fetched AS (
    SELECT subject_id, data_type, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           split_part(dataset_id, '-', 1)::HUGEINT AS low, split_part(dataset_id, '-', 2)::HUGEINT AS high
    FROM dataset_responses
    WHERE fetched_at AT TIME ZONE 'UTC' < TIMESTAMP '2026-04-06' AND data_source_id LIKE 'derived:%'
),
days AS (
    SELECT n.subject_id, n.data_type, n.day, max(f.fetched_at) AS latest
    FROM needed n
    LEFT JOIN fetched f ON f.subject_id = n.subject_id AND f.data_type = n.data_type
                       AND f.low <= epoch_ns(n.day::TIMESTAMP) AND f.high >= epoch_ns((n.day + 1)::TIMESTAMP)
    GROUP BY n.subject_id, n.data_type, n.day
),
unsettled AS (
    SELECT *, day - row_number() OVER (PARTITION BY subject_id, data_type ORDER BY day)::INT AS run
    FROM days
    WHERE latest IS NULL OR latest < day + CASE WHEN data_type = 'steps' THEN 1 ELSE 4 END
)
SELECT subject_id, data_type, min(day) AS start_date, max(day) + 1 AS end_date,
       count(*) FILTER (WHERE latest IS NULL) AS never_fetched, count(latest) AS fetched_early,
       epoch_ns(min(day)::TIMESTAMP) || '-' || epoch_ns((max(day) + 1)::TIMESTAMP) AS dataset_id
FROM unsettled
GROUP BY subject_id, data_type, run
