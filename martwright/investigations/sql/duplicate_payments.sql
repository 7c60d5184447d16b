SELECT lifecycle_id, customer_id, beneficiary_id, sender_transaction_currency, amount,
       lag(lifecycle_id) OVER alike AS earlier_lifecycle_id,
       event_received_at - lag(event_received_at) OVER alike AS ms_since_earlier
FROM payments
WHERE customer_id IS NOT NULL AND beneficiary_id IS NOT NULL AND sender_transaction_currency IS NOT NULL
  AND amount IS NOT NULL AND event_received_at IS NOT NULL AND lower(outcome_decision) IS DISTINCT FROM 'decline'
WINDOW alike AS (
    PARTITION BY customer_id, beneficiary_id, sender_transaction_currency, amount
    ORDER BY event_received_at, lifecycle_id)
QUALIFY ms_since_earlier <= 86400000
