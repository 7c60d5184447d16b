WITH crossed AS (
    SELECT *, EXISTS (FROM alert_updates a WHERE a.lifecycle_id = p.lifecycle_id) AS is_alerted,
           (SELECT sum(loss_usd) FROM fraud_claims c WHERE c.lifecycle_id = p.lifecycle_id AND fraud_indicator) AS loss
    FROM payments p
)
SELECT received_month AS create_month, channel_type,
       count(*) FILTER (is_alerted AND is_fraud) AS true_alerts,
       count(*) FILTER (is_alerted AND NOT is_fraud) AS false_alerts,
       count(*) FILTER (NOT is_alerted AND is_fraud) AS missed_frauds,
       count(*) FILTER (NOT is_alerted AND NOT is_fraud) AS quiet,
       true_alerts / nullif(true_alerts + missed_frauds, 0) AS detection_rate,
       false_alerts / nullif(true_alerts, 0) AS false_per_true,
       CAST(coalesce(sum(loss) FILTER (NOT is_alerted), 0) AS DECIMAL(28, 2)) AS missed_loss_usd
FROM crossed
GROUP BY received_month, channel_type
