SELECT p.lifecycle_id, p.customer_id, p.device_id, p.beneficiary_id, p.received AS paid_at,
       max(e.received) FILTER (e.type = 'login' AND lower(e.outcome_decision) = 'pass' AND e.device_id = p.device_id)
           AS login_at,
       max(e.received) FILTER (e.type = 'beneficiary_added' AND e.beneficiary_id = p.beneficiary_id) AS added_at,
       count(DISTINCT e.event_id) FILTER (e.type = 'login' AND lower(e.outcome_decision) = 'fail') AS failed_logins,
       p.is_fraud
FROM payments p
JOIN typed_events e ON e.customer_id = p.customer_id AND e.received BETWEEN p.received - INTERVAL 24 HOURS AND p.received
WHERE NOT EXISTS (
    FROM typed_events used
    WHERE used.customer_id = p.customer_id AND used.device_id = p.device_id
      AND used.received < p.received - INTERVAL 24 HOURS
)
GROUP BY ALL
HAVING login_at IS NOT NULL AND added_at IS NOT NULL
