SELECT received_date AS create_date, entity, count(*) AS claims, count(DISTINCT lifecycle_id) AS frauds,
       CAST(coalesce(sum(loss_usd), 0) AS DECIMAL(28, 2)) AS loss_usd, max(c.ingest_ts) AS last_claim_ts
FROM fraud_claims c LEFT JOIN payments USING (lifecycle_id)
WHERE fraud_indicator
GROUP BY ALL
