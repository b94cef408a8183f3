-- Re-extracted, changed and tied measurements per subject and metric.
WITH latest AS (
    SELECT subject_id, data_type, start_time, max(extracted_at) AS ext
    FROM fitness_raw GROUP BY subject_id, data_type, start_time
), m AS (
    SELECT r.subject_id, r.data_type, r.start_time,
           count(DISTINCT r.extracted_at) AS versions,
           count(DISTINCT coalesce(CAST(r.value AS VARCHAR), 'NULL')) AS distinct_values,
           count(DISTINCT CASE WHEN r.extracted_at = l.ext
                               THEN coalesce(CAST(r.end_time AS VARCHAR), 'NULL') || '|' || coalesce(CAST(r.value AS VARCHAR), 'NULL') END) AS latest_variants
    FROM fitness_raw r JOIN latest l USING (subject_id, data_type, start_time)
    GROUP BY r.subject_id, r.data_type, r.start_time
)
SELECT subject_id, data_type, count(*) AS measurements,
       count(*) FILTER (WHERE versions >= 2) AS versioned,
       count(*) FILTER (WHERE distinct_values > 1) AS changed,
       count(*) FILTER (WHERE latest_variants > 1) AS tied
FROM m
GROUP BY subject_id, data_type
