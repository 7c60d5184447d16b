WITH source AS (
    SELECT * FROM initiations
    WHERE lifecycle_id IS NOT NULL AND ingest_ts < '2024-06-28' AND received < '2024-06-28'
    QUALIFY row_number() OVER (
        PARTITION BY lifecycle_id ORDER BY event_occurred_at DESC NULLS LAST, event_id DESC, ingest_ts DESC) = 1
), mart AS (
    SELECT *, count(*) OVER (PARTITION BY lifecycle_id) AS copies FROM kpi_rows WHERE lifecycle_id IS NOT NULL
)
SELECT DISTINCT lifecycle_id,
       CASE WHEN m.lifecycle_id IS NULL THEN 'missing_in_mart'
            WHEN s.lifecycle_id IS NULL THEN 'missing_in_source'
            WHEN copies > 1 THEN 'repeated_in_mart'
            WHEN create_date IS DISTINCT FROM received_date THEN 'day_differs'
            WHEN lower(m.outcome_decision) IS DISTINCT FROM lower(s.outcome_decision) THEN 'outcome_differs'
       END AS finding,
       received_date AS source_date, coalesce(copies, 0) AS mart_rows
FROM source s FULL JOIN mart m USING (lifecycle_id)
WHERE finding IS NOT NULL
