SELECT analyst_id, count(*) AS auth_count, count(DISTINCT lifecycle_id) AS payments,
       count(DISTINCT lifecycle_id) FILTER (is_fraud) AS frauds,
       CAST(coalesce(sum(loss_usd), 0) AS DECIMAL(28, 2)) AS net_loss_usd, frauds / nullif(payments, 0) AS fraud_share
FROM (SELECT *, lifecycle_id IN (SELECT lifecycle_id FROM fraud_claims WHERE fraud_indicator) AS is_fraud
      FROM manual_auths)
GROUP BY analyst_id
