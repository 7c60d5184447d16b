WITH arrivals AS (
    SELECT 'event_store' AS source_table, lifecycle_id, ingest_ts FROM event_store
    UNION ALL SELECT 'manual_auths', lifecycle_id, ingest_ts FROM manual_auths
    UNION ALL SELECT 'alert_updates', lifecycle_id, ingest_ts FROM alert_updates
    UNION ALL SELECT 'fraud_claims', lifecycle_id, ingest_ts FROM fraud_claims
), aged AS (
    SELECT source_table, lifecycle_id, CAST(a.ingest_ts AS DATE) - received_date AS age,
           unnest([7, 30, 60, 90, 120, 180]) AS lookback_days
    FROM arrivals a JOIN payments USING (lifecycle_id) WHERE received IS NOT NULL
)
SELECT source_table, lookback_days, count(*) AS total_rows, count(*) FILTER (age > lookback_days) AS missed_rows,
       count(DISTINCT lifecycle_id) FILTER (age > lookback_days) AS missed_payments,
       missed_rows / total_rows AS missed_share
FROM aged
GROUP BY source_table, lookback_days
