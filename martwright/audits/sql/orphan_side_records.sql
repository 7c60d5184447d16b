WITH records AS (
    SELECT 'manual_auths' AS source_table, auth_id AS record_id, lifecycle_id, loss_usd FROM manual_auths
    UNION SELECT 'alert_updates', update_id, lifecycle_id, NULL FROM alert_updates
    UNION SELECT 'fraud_claims', claim_id, lifecycle_id, loss_usd FROM fraud_claims
)
SELECT source_table, record_id, lifecycle_id,
       CASE WHEN lifecycle_id IS NULL THEN 'no_key'
            WHEN EXISTS (FROM event_store e WHERE e.lifecycle_id = r.lifecycle_id) THEN 'no_initiation'
            ELSE 'unknown_lifecycle' END AS finding,
       loss_usd
FROM records r
WHERE NOT EXISTS (FROM initiations i WHERE i.lifecycle_id = r.lifecycle_id)
