WITH RECURSIVE subsets AS (
    SELECT lifecycle_id, is_fraud, [rule_name] AS rules FROM payment_rules
    UNION ALL
    SELECT s.lifecycle_id, s.is_fraud, list_append(s.rules, r.rule_name)
    FROM subsets s JOIN payment_rules r ON r.lifecycle_id = s.lifecycle_id AND r.rule_name > s.rules[-1]
)
SELECT array_to_string(rules, ',') AS rule_set, CAST(len(rules) AS INTEGER) AS set_size, count(*) AS hits,
       count(*) FILTER (is_fraud) AS fraud_hits, fraud_hits / hits AS fraud_share
FROM subsets WHERE len(rules) >= 2
GROUP BY rules HAVING hits >= 2 AND hits * 2000 >= (SELECT count(*) FROM payments)
