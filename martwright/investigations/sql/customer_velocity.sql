SELECT lifecycle_id, customer_id,
       count(*) OVER (by_time RANGE 3599999 PRECEDING) AS payments_1h,
       count(*) OVER (by_time RANGE 86399999 PRECEDING) AS payments_24h,
       CAST(coalesce(sum(amount) OVER (in_currency RANGE 86399999 PRECEDING), 0) AS DECIMAL(28, 2)) AS amount_24h,
       event_received_at - max(event_received_at) OVER (by_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS ms_since_previous
FROM payments WHERE customer_id IS NOT NULL AND event_received_at IS NOT NULL
WINDOW by_time AS (PARTITION BY customer_id ORDER BY event_received_at),
       in_currency AS (PARTITION BY customer_id, sender_transaction_currency ORDER BY event_received_at)
