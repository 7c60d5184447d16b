SELECT rule_name, count(*) AS hits, count(*) FILTER (is_fraud) AS fraud_hits, count(*) FILTER (is_sole) AS sole_hits,
       count(*) FILTER (is_sole AND is_fraud) AS sole_fraud_hits, fraud_hits / hits AS hit_precision,
       fraud_hits / nullif((SELECT count(*) FROM payments WHERE is_fraud), 0) AS fraud_recall
FROM (SELECT *, count(*) OVER (PARTITION BY lifecycle_id) = 1 AS is_sole FROM payment_rules)
GROUP BY rule_name
