-- Responses, empty responses and points per subject and metric.
SELECT subject_id, data_type, count(*) AS responses,
       count(*) FILTER (WHERE coalesce(len(point), 0) = 0) AS empty_responses,
       CAST(sum(coalesce(len(point), 0)) AS BIGINT) AS points
FROM dataset_responses
GROUP BY subject_id, data_type
