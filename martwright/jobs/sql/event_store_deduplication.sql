SELECT event_id, ingest_ts, lifecycle_id, event_type, event_occurred_at, amount, payment_note, deliveries,
       last_ingest_ts
FROM first_deliveries
JOIN (SELECT event_id, count(*) AS deliveries, max(ingest_ts) AS last_ingest_ts FROM event_store GROUP BY event_id)
USING (event_id)
