WITH alerts AS (
    SELECT lifecycle_id, update_id, alert_status, final_decision FROM alert_updates
    WHERE ingest_ts >= '2024-02-29' AND ingest_ts < '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY lifecycle_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
), frauds AS (
    SELECT lifecycle_id, claim_id, fraud_type FROM fraud_claims
    WHERE fraud_indicator AND ingest_ts >= '2024-02-29' AND ingest_ts < '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY lifecycle_id ORDER BY claim_id DESC) = 1
)
SELECT received_date AS create_date, entity, portfolio, risk_channel, payment_class, channel_type, payment_source,
       outcome_decision, country_code, customer_type, receiver_transaction_currency, sender_transaction_currency,
       transaction_type, update_id IS NOT NULL AS alert_indicator, alert_status, final_decision,
       claim_id IS NOT NULL AS fraud_indicator, fraud_type, count(*) AS count_of_payments,
       CAST(sum(round(CAST(amount AS DECIMAL(24, 2)) * usd_rate, 2)) AS DECIMAL(28, 2)) AS transaction_amount_usd
FROM spring_extracts
LEFT JOIN alerts USING (lifecycle_id)
LEFT JOIN frauds USING (lifecycle_id)
LEFT JOIN rates_in_force USING (sender_transaction_currency, received_date)
WHERE type = 'transfer_initiation'
GROUP BY ALL
