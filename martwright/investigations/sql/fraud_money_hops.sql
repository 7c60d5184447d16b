WITH RECURSIVE transfers AS (
    SELECT lifecycle_id, customer_id, beneficiary_id, received, is_fraud FROM payments
    WHERE customer_id IS NOT NULL AND beneficiary_id IS NOT NULL AND received IS NOT NULL
), trails AS (
    SELECT lifecycle_id, beneficiary_id, received, 1 AS hops FROM transfers WHERE is_fraud
    UNION
    SELECT n.lifecycle_id, n.beneficiary_id, n.received, hops + 1
    FROM trails t JOIN transfers n
      ON n.customer_id = t.beneficiary_id AND n.received > t.received AND n.received <= t.received + INTERVAL 72 HOUR
)
SELECT beneficiary_id AS account_id, min(hops) AS hops, min(received) AS first_reached_at,
       count(DISTINCT lifecycle_id) AS trail_payments
FROM trails
GROUP BY beneficiary_id
