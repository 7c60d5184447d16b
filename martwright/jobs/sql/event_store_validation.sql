WITH known_types AS (SELECT lower(unnest(event_types)) AS type FROM report_specs),
checked AS (
    SELECT event_id, ingest_ts, type = 'transfer_initiation' AS initiates, concat_ws(',',
        CASE WHEN lifecycle_id IS NULL THEN 'no_lifecycle' END,
        CASE WHEN (type IN (FROM known_types)) IS NOT TRUE THEN 'unknown_type' END,
        CASE WHEN event_occurred_at IS NULL OR event_received_at IS NULL THEN 'no_time' END,
        CASE WHEN event_occurred_at > received + INTERVAL 60 SECOND OR received > ingest_ts + INTERVAL 60 SECOND
             THEN 'clock_order' END,
        CASE WHEN initiates AND (amount IS NULL OR amount <= 0) THEN 'bad_amount' END,
        CASE WHEN initiates AND (sender_transaction_currency IN (SELECT currency FROM exchange_rates)) IS NOT TRUE
             THEN 'unknown_currency' END,
        CASE WHEN initiates AND (risk_score < 0 OR risk_score > 1000) THEN 'bad_score' END) AS faults
    FROM typed_events
)
SELECT event_id, ingest_ts, faults FROM checked WHERE faults != ''
