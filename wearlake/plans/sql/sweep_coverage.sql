-- Measurements a daily run plus an N-day sweep would miss or leave stale.
WITH m AS (
    SELECT data_type, (start_time AT TIME ZONE 'UTC')::DATE AS day,
           min(extracted_at) AS first_ext, max(extracted_at) AS last_ext
    FROM fitness_raw
    GROUP BY subject_id, data_type, start_time
), n AS (SELECT unnest([1, 2, 3, 7, 14]) AS sweep_days)
SELECT data_type, CAST(sweep_days AS INTEGER) AS sweep_days, count(*) AS measurements,
       count(*) FILTER (WHERE (first_ext AT TIME ZONE 'UTC') >= day + sweep_days + 1) AS missed,
       count(*) FILTER (WHERE (first_ext AT TIME ZONE 'UTC') < day + sweep_days + 1
                          AND (last_ext AT TIME ZONE 'UTC') >= day + sweep_days + 1) AS stale
FROM m, n
GROUP BY data_type, sweep_days
