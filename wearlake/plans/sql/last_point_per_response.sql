-- Last point by position next to the latest by time.
WITH r AS (
    SELECT response_id, point[len(point)].startTimeNanos AS last_by_position_nanos,
           list_max(list_transform(point, lambda p: {'n': TRY_CAST(p.startTimeNanos AS HUGEINT), 't': p.startTimeNanos})).t AS latest_start_nanos
    FROM dataset_responses
    WHERE len(point) > 0
)
SELECT response_id, last_by_position_nanos, latest_start_nanos,
       last_by_position_nanos = latest_start_nanos AS in_order
FROM r
