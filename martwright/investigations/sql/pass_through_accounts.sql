WITH transfers AS (
    SELECT * FROM payments WHERE amount > 0 AND customer_id != beneficiary_id AND event_received_at IS NOT NULL
), inbound AS (
    SELECT i.beneficiary_id AS account_id, i.customer_id, min(o.event_received_at - i.event_received_at) AS delay
    FROM transfers i LEFT JOIN transfers o
      ON o.customer_id = i.beneficiary_id AND o.sender_transaction_currency = i.sender_transaction_currency
     AND o.event_received_at > i.event_received_at AND o.event_received_at <= i.event_received_at + 86400000
     AND o.amount <= i.amount AND CAST(o.amount AS DECIMAL(24, 2)) * 5 >= CAST(i.amount AS DECIMAL(24, 2)) * 4
    GROUP BY i.lifecycle_id, i.beneficiary_id, i.customer_id
)
SELECT account_id, count(*) AS inbound_payments, count(delay) AS passed_on,
       count(DISTINCT customer_id) FILTER (delay IS NOT NULL) AS payers, min(delay) AS fastest_ms
FROM inbound
GROUP BY account_id HAVING passed_on > 0
