WITH filtered AS (
    SELECT *, CASE WHEN type IS DISTINCT FROM 'transfer_initiation' THEN 'other_type'
                   WHEN ingest_ts < '2024-02-29' THEN 'ingested_before'
                   WHEN ingest_ts >= '2024-07-01' THEN 'ingested_after'
                   WHEN received IS NULL THEN 'received_missing'
                   WHEN received < '2024-02-29' THEN 'received_before'
                   WHEN received >= '2024-07-01' THEN 'received_after' END AS dropped_by
    FROM typed_events
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY dropped_by, lifecycle_id
        ORDER BY event_occurred_at DESC NULLS LAST, event_id DESC, ingest_ts DESC) AS place
    FROM filtered
)
SELECT CAST(ingest_ts AS DATE) AS ingest_date,
       coalesce(dropped_by, CASE WHEN place = 1 THEN 'kept' WHEN lifecycle_id IS NULL THEN 'null_lifecycle'
                                 ELSE 'superseded' END) AS reason,
       count(*) AS row_count
FROM ranked
GROUP BY ALL
