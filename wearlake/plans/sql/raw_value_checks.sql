-- Unique response ids, positive raw values, accepted metric names.
WITH checks AS (
    SELECT 'dataset_responses' AS table_name, 'unique' AS check_name, 'response_id' AS column_name,
           count(*) - count(DISTINCT response_id) AS observed
    FROM dataset_responses
    UNION ALL
    SELECT 'fitness_raw', 'positive', 'value', count(*) FILTER (WHERE value <= 0) FROM fitness_raw
    UNION ALL
    SELECT 'fitness_raw', 'accepted_values', 'data_type',
           count(*) FILTER (WHERE data_type IS NULL OR data_type NOT IN ('steps', 'heart_rate', 'sleep'))
    FROM fitness_raw
)
SELECT table_name, check_name, column_name, CAST(observed AS BIGINT) AS observed,
       CAST(0 AS BIGINT) AS expected, observed = 0 AS passed
FROM checks
