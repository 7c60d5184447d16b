SELECT lifecycle_id, original.received_date AS first_date, latest.received_date AS last_date,
       original.amount IS DISTINCT FROM latest.amount AS amount_changed,
       original.beneficiary_id IS DISTINCT FROM latest.beneficiary_id AS beneficiary_changed,
       lower(original.outcome_decision) AS first_decision, lower(latest.outcome_decision) AS last_decision
FROM payments latest
JOIN (
    SELECT * FROM initiations
    QUALIFY row_number() OVER (
        PARTITION BY lifecycle_id ORDER BY event_occurred_at NULLS FIRST, event_id, ingest_ts) = 1
) original USING (lifecycle_id)
WHERE original.event_id != latest.event_id
