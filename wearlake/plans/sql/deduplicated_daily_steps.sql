-- Daily steps with overlapping step intervals counted once: time is cut into
-- slices at every interval bound, each slice is shared by the k intervals covering
-- it, and a row keeps its steps times its shared time over its length.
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
spans AS (
    SELECT subject_id, start_time, end_time FROM staged
    WHERE data_type = 'steps' AND end_time > start_time
),
cuts AS (
    SELECT subject_id, start_time AS t FROM spans
    UNION
    SELECT subject_id, end_time FROM spans
),
slices AS (
    SELECT subject_id, t AS a, lead(t) OVER (PARTITION BY subject_id ORDER BY t) AS b FROM cuts
),
covered AS (
    SELECT sl.subject_id, sl.a, sl.b, sp.start_time
    FROM slices sl
    JOIN spans sp ON sp.subject_id = sl.subject_id AND sp.start_time <= sl.a AND sl.b <= sp.end_time
),
k AS (SELECT subject_id, a, count(*) AS k FROM covered GROUP BY subject_id, a),
shared AS (
    SELECT c.subject_id, c.start_time,
           sum(CAST(epoch_us(c.b) - epoch_us(c.a) AS DOUBLE) / k.k) AS w
    FROM covered c JOIN k ON k.subject_id = c.subject_id AND k.a = c.a
    GROUP BY c.subject_id, c.start_time
)
SELECT st.subject_id, st.day AS date, count(*) AS step_rows,
       sum(st.value) AS total_steps,
       sum(st.value * coalesce(sh.w / CAST(epoch_us(st.end_time) - epoch_us(st.start_time) AS DOUBLE),
                               1.0)) AS deduplicated_steps
FROM staged st
LEFT JOIN shared sh ON sh.subject_id = st.subject_id AND sh.start_time = st.start_time
WHERE st.data_type = 'steps'
GROUP BY st.subject_id, st.day
