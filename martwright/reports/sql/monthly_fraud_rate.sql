WITH valued AS (
    SELECT *, round(CAST(amount AS DECIMAL(24, 2)) * usd_rate, 2) AS usd
    FROM payments LEFT JOIN rates_in_force USING (sender_transaction_currency, received_date)
)
SELECT received_month AS create_month, entity, payment_source, count(*) AS payments,
       count(*) FILTER (is_fraud) AS frauds, count(*) FILTER (usd IS NULL) AS unvalued,
       CAST(coalesce(sum(usd), 0) AS DECIMAL(28, 2)) AS total_usd,
       CAST(coalesce(sum(usd) FILTER (is_fraud), 0) AS DECIMAL(28, 2)) AS fraud_usd,
       CASE WHEN total_usd > 0 THEN 10000 * CAST(fraud_usd AS DOUBLE) / total_usd END AS fraud_bps
FROM valued
GROUP BY received_month, entity, payment_source
