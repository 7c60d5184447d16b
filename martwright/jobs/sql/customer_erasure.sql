WITH
erased AS (
    SELECT customer_id FROM customer_profiles WHERE customer_id IS NOT NULL AND valid_from < '2024-07-01'
    GROUP BY customer_id HAVING last(is_deleted ORDER BY valid_from, change_id)
),
erased_lifecycles AS (SELECT lifecycle_id FROM event_store WHERE customer_id IN (FROM erased)),
marked AS (
    SELECT *, customer_id IN (FROM erased) OR lifecycle_id IN (FROM erased_lifecycles) AS is_erased FROM event_store
)
SELECT 'event_store' AS source_table, event_id AS record_id, lifecycle_id,
       if(is_erased, NULL, customer_id) AS customer_id,
       if(is_erased OR beneficiary_id IN (FROM erased), NULL, beneficiary_id) AS beneficiary_id,
       if(is_erased, NULL, device_id) AS device_id, if(is_erased, NULL, payment_note) AS free_text
FROM marked
UNION ALL
SELECT 'fraud_claims', claim_id, lifecycle_id, NULL, NULL, NULL,
       if(lifecycle_id IN (FROM erased_lifecycles), NULL, narrative)
FROM fraud_claims
UNION ALL
SELECT 'customer_profiles', change_id, NULL, customer_id, NULL, NULL, NULL
FROM customer_profiles ANTI JOIN erased USING (customer_id)
