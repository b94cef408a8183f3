-- Nights with the heart rate during them and the steps of the 24 hours before.
WITH RECURSIVE staged AS (
    SELECT * FROM fitness_raw
    QUALIFY row_number() OVER (PARTITION BY subject_id, data_type, start_time
        ORDER BY extracted_at DESC, end_time DESC NULLS LAST, value DESC NULLS LAST) = 1
),
sleep AS (
    SELECT subject_id, start_time AS s, coalesce(end_time, start_time) AS e,
           CASE WHEN value IN (2, 4, 5, 6) THEN date_sub('minute', start_time, end_time) END AS asleep,
           row_number() OVER (PARTITION BY subject_id ORDER BY start_time) AS n
    FROM staged WHERE data_type = 'sleep'
),
walk AS (
    SELECT subject_id, s, e, asleep, n, s AS night_start, e AS latest FROM sleep WHERE n = 1
    UNION ALL
    SELECT x.subject_id, x.s, x.e, x.asleep, x.n,
           CASE WHEN x.s > w.latest + INTERVAL 60 MINUTES THEN x.s ELSE w.night_start END,
           CASE WHEN x.s > w.latest + INTERVAL 60 MINUTES THEN x.e ELSE greatest(w.latest, x.e) END
    FROM walk w JOIN sleep x ON x.subject_id = w.subject_id AND x.n = w.n + 1
),
nights AS (
    SELECT subject_id, night_start, max(e) AS night_end, coalesce(sum(asleep), 0) / 60.0::DOUBLE AS asleep_hours
    FROM walk GROUP BY subject_id, night_start
),
heart AS (
    SELECT n.subject_id, night_start, min(value) AS lowest_bpm, avg(value) AS mean_bpm
    FROM nights n JOIN staged h ON h.subject_id = n.subject_id AND start_time >= night_start AND start_time < night_end
    WHERE data_type = 'heart_rate' AND value > 0 GROUP BY ALL
),
walked AS (
    SELECT n.subject_id, night_start, sum(value) AS steps_before
    FROM nights n JOIN staged h ON h.subject_id = n.subject_id AND start_time >= night_start - INTERVAL 24 HOURS AND start_time < night_start
    WHERE data_type = 'steps' GROUP BY ALL
)
SELECT subject_id, night_start, night_end, asleep_hours, lowest_bpm, mean_bpm, steps_before
FROM nights LEFT JOIN heart USING (subject_id, night_start) LEFT JOIN walked USING (subject_id, night_start)
