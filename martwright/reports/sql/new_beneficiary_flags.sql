WITH ordered AS (
    SELECT lifecycle_id,
           row_number() OVER (PARTITION BY customer_id, beneficiary_id ORDER BY event_received_at, lifecycle_id) - 1
               AS prior_payments,
           event_received_at - (
               SELECT max(a.event_received_at) FROM typed_events a
               WHERE a.type = 'beneficiary_added' AND a.customer_id = p.customer_id
                 AND a.beneficiary_id = p.beneficiary_id AND a.event_received_at <= p.event_received_at
           ) AS ms_since_added
    FROM payments p
    WHERE customer_id IS NOT NULL AND beneficiary_id IS NOT NULL AND event_received_at IS NOT NULL
)
SELECT lifecycle_id, CASE WHEN prior_payments = 0 THEN 'Y' WHEN prior_payments > 0 THEN 'N' END AS new_beneficiary_flag,
       prior_payments, ms_since_added
FROM payments LEFT JOIN ordered USING (lifecycle_id)
