-- Exact repeated raw rows per metric.
WITH g AS (
    SELECT data_type, count(*) AS n
    FROM fitness_raw
    GROUP BY subject_id, data_type, value, start_time, end_time, extracted_at
)
SELECT data_type, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM g
GROUP BY data_type
