-- Listed streams whose type name contains 'heart_rate', per person.
WITH e AS (
    SELECT catalog_id, subject_id, fetched_at, unnest(dataSource) AS ds FROM source_catalogs
)
SELECT subject_id, ds.dataStreamId AS data_stream_id,
       min(fetched_at) AT TIME ZONE 'UTC' AS first_listed, max(fetched_at) AT TIME ZONE 'UTC' AS last_listed,
       count(DISTINCT catalog_id) AS listings
FROM e
WHERE contains(lower(ds.dataType.name), 'heart_rate')
GROUP BY subject_id, ds.dataStreamId
