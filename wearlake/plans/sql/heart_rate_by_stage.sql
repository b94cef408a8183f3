-- Heart-rate samples per sleep stage of the segments holding them.
WITH staged_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY subject_id, data_type, start_time
        ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM fitness_raw
    WHERE TRUE
),
staged AS (
    SELECT subject_id, data_type, start_time, end_time,
           date_sub('minute', start_time, end_time) / 60.0::DOUBLE AS duration_hours,
           CAST(value AS DOUBLE) AS value, extracted_at,
           CASE WHEN data_type = 'sleep' AND value = 1 THEN 'awake'
                WHEN data_type = 'sleep' AND value = 2 THEN 'sleep'
                WHEN data_type = 'sleep' AND value = 3 THEN 'out_of_bed'
                WHEN data_type = 'sleep' AND value = 4 THEN 'light'
                WHEN data_type = 'sleep' AND value = 5 THEN 'deep'
                WHEN data_type = 'sleep' AND value = 6 THEN 'rem'
           END AS sleep_stage,
           (start_time AT TIME ZONE 'UTC')::DATE AS day
    FROM staged_ranked
    WHERE rn = 1
)
SELECT g.subject_id, g.sleep_stage, count(*) AS sample_count, avg(h.value) AS mean_bpm
FROM staged g JOIN staged h
  ON h.subject_id = g.subject_id AND h.data_type = 'heart_rate'
 AND g.start_time <= h.start_time AND h.start_time < g.end_time
WHERE g.data_type = 'sleep' AND g.end_time IS NOT NULL
GROUP BY g.subject_id, g.sleep_stage
