WITH losses AS (
    SELECT received_month AS create_month, beneficiary_id, count(DISTINCT lifecycle_id) AS frauds,
           count(DISTINCT customer_id) AS victims, CAST(coalesce(sum(loss_usd), 0) AS DECIMAL(28, 2)) AS loss_usd
    FROM payments JOIN fraud_claims USING (lifecycle_id)
    WHERE fraud_indicator AND beneficiary_id IS NOT NULL AND received IS NOT NULL
    GROUP BY ALL
)
SELECT create_month,
       CAST(row_number() OVER (PARTITION BY create_month ORDER BY loss_usd DESC, frauds DESC, beneficiary_id)
            AS INTEGER) AS loss_rank,
       beneficiary_id, frauds, victims, loss_usd
FROM losses
QUALIFY loss_rank <= 20
