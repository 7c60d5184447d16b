SELECT lifecycle_id, event_type, event_occurred_at, event_id, ingest_ts, event_received_at, office_id,
       outcome_decision, amount
FROM next_extract
