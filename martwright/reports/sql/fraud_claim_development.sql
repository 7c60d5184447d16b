WITH claims AS (
    SELECT lifecycle_id, received_month, loss_usd, greatest(date_diff('month', received_month, reported_at), 0) AS age
    FROM fraud_claims JOIN payments USING (lifecycle_id)
    WHERE fraud_indicator AND reported_at < '2024-07-01'
), cells AS (
    SELECT CAST(month AS DATE) AS payment_month,
           CAST(unnest(generate_series(0, date_diff('month', month, DATE '2024-06-01'))) AS INTEGER) AS months_after
    FROM generate_series(DATE '2023-10-01', DATE '2024-06-01', INTERVAL 1 MONTH) AS months (month)
)
SELECT payment_month, months_after, count(*) FILTER (age = months_after) AS new_claims,
       CAST(coalesce(sum(loss_usd) FILTER (age = months_after), 0) AS DECIMAL(28, 2)) AS new_loss_usd,
       CAST(coalesce(sum(loss_usd), 0) AS DECIMAL(28, 2)) AS total_loss_usd,
       count(DISTINCT lifecycle_id) AS total_frauds
FROM cells LEFT JOIN claims ON received_month = payment_month AND age <= months_after
GROUP BY payment_month, months_after
