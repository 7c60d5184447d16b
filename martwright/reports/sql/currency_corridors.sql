WITH flows AS (
    SELECT create_month, upper(sender_transaction_currency) AS sender_currency,
           upper(receiver_transaction_currency) AS receiver_currency,
           CAST(coalesce(sum(count_of_payments), 0) AS BIGINT) AS payments,
           CAST(coalesce(sum(transaction_amount_usd), 0) AS DECIMAL(28, 2)) AS amount_usd
    FROM kpi_rows WHERE create_month IS NOT NULL AND sender_currency != receiver_currency
    GROUP BY ALL
)
SELECT *, CAST(amount_usd AS DOUBLE) / nullif(sum(amount_usd) OVER (PARTITION BY create_month), 0) AS month_share,
       CAST(rank() OVER (PARTITION BY create_month ORDER BY amount_usd DESC) AS INTEGER) AS corridor_rank
FROM flows
