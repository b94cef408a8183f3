-- Overlapping step intervals per person and day (brute-force pairs).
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
),
s AS (SELECT subject_id, start_time, end_time, day FROM staged WHERE data_type = 'steps' AND end_time IS NOT NULL),
p AS (
    SELECT a.subject_id, a.start_time AS a_start, b.start_time AS b_start
    FROM s a JOIN s b ON a.subject_id = b.subject_id AND b.start_time > a.start_time AND b.start_time < a.end_time
),
pairs AS (SELECT subject_id, a_start, count(*) AS n FROM p GROUP BY ALL),
hit AS (SELECT subject_id, a_start AS t FROM p UNION SELECT subject_id, b_start FROM p)
SELECT s.subject_id, s.day AS date, count(*) AS step_rows,
       CAST(coalesce(sum(pairs.n), 0) AS BIGINT) AS overlapping_pairs,
       count(hit.t) AS overlapped_rows
FROM s
LEFT JOIN pairs ON pairs.subject_id = s.subject_id AND pairs.a_start = s.start_time
LEFT JOIN hit ON hit.subject_id = s.subject_id AND hit.t = s.start_time
GROUP BY s.subject_id, s.day
