SELECT p.received_month AS create_month, p.channel_type, count(*) AS payments, count(c.event_id) AS challenged,
       count(*) FILTER (lower(c.outcome_decision) = 'pass') AS passed, passed / nullif(challenged, 0) AS pass_rate,
       count(c.event_id) FILTER (p.is_fraud) AS frauds_challenged,
       count(*) FILTER (p.is_fraud AND lower(c.outcome_decision) = 'pass') AS frauds_passed
FROM payments p
LEFT JOIN last_of_types c ON c.lifecycle_id = p.lifecycle_id AND c.type = 'step_up_challenge'
GROUP BY 1, 2
