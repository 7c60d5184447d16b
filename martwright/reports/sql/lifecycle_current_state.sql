WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY lifecycle_id ORDER BY event_occurred_at NULLS FIRST, event_id, ingest_ts) AS place
    FROM typed_events
)
SELECT lifecycle_id, last(event_id ORDER BY place) AS event_id, last(type ORDER BY place) AS event_type,
       last(event_occurred_at ORDER BY place) AS event_occurred_at,
       last(outcome_decision ORDER BY place) FILTER (outcome_decision IS NOT NULL) AS last_outcome,
       last(amount ORDER BY place) FILTER (amount IS NOT NULL) AS last_amount,
       count(DISTINCT event_id) AS event_count, min(event_occurred_at) AS first_occurred_at
FROM numbered
GROUP BY lifecycle_id
