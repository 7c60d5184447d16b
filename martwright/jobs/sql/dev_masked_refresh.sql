SELECT source_table, record_id, lifecycle_id,
       CAST('0x' || left(sha256('trial:account:' || customer_id), 15) AS BIGINT) AS customer_id,
       CAST('0x' || left(sha256('trial:account:' || beneficiary_id), 15) AS BIGINT) AS beneficiary_id,
       CAST('0x' || left(sha256('trial:device:' || device_id), 15) AS BIGINT) AS device_id,
       CAST('0x' || left(sha256('trial:analyst:' || analyst_id), 15) AS BIGINT) AS analyst_id,
       CASE WHEN coalesce(payment_note, narrative) IS NOT NULL THEN 'redacted' END AS free_text
FROM (
    SELECT 'event_store' AS source_table, event_id AS record_id, * FROM event_store
    UNION ALL BY NAME SELECT 'customer_profiles' AS source_table, change_id AS record_id, * FROM customer_profiles
    UNION ALL BY NAME SELECT 'fraud_claims' AS source_table, claim_id AS record_id, * FROM fraud_claims
    UNION ALL BY NAME SELECT 'manual_auths' AS source_table, auth_id AS record_id, * FROM manual_auths
    UNION ALL BY NAME SELECT 'alert_updates' AS source_table, update_id AS record_id, * FROM alert_updates
)
