WITH scored AS (
    SELECT channel_type, received_month, least(risk_score // 100, 9) AS bin FROM payments
    WHERE risk_score BETWEEN 0 AND 1000 AND channel_type IS NOT NULL AND received >= '2023-10-01'
), cells AS (
    SELECT channel_type, received_month AS create_month, unnest(range(10)) AS cell
    FROM (SELECT DISTINCT channel_type, received_month FROM scored WHERE received_month >= '2024-01-01')
), shares AS (
    SELECT channel_type, create_month,
           count(*) FILTER (received_month = create_month) AS payments,
           count(*) FILTER (received_month < '2024-01-01') AS baseline_payments,
           CAST(count(*) FILTER (bin = cell AND received_month = create_month) + 0.5 AS DOUBLE)
               / (payments + 5) AS share,
           CAST(count(*) FILTER (bin = cell AND received_month < '2024-01-01') + 0.5 AS DOUBLE)
               / (baseline_payments + 5) AS baseline_share
    FROM cells JOIN scored USING (channel_type)
    GROUP BY channel_type, create_month, cell
)
SELECT channel_type, create_month, payments, baseline_payments,
       sum((share - baseline_share) * ln(share / baseline_share)) FILTER (baseline_payments > 0) AS psi
FROM shares
GROUP BY channel_type, create_month, payments, baseline_payments
