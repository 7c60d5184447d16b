WITH published AS (SELECT * FROM kpi_rows WHERE create_date BETWEEN '2023-10-01' AND '2024-06-27'),
calendar AS (
    SELECT *, CAST(unnest(generate_series(DATE '2023-10-01', DATE '2024-06-27', INTERVAL 1 DAY)) AS DATE) AS create_date
    FROM (SELECT DISTINCT entity, channel_type FROM published)
), daily AS (
    SELECT entity, channel_type, create_date, CAST(coalesce(sum(count_of_payments), 0) AS BIGINT) AS payments,
           CAST(coalesce(sum(transaction_amount_usd), 0) AS DECIMAL(28, 2)) AS amount_usd
    FROM (FROM calendar UNION ALL BY NAME FROM published)
    GROUP BY ALL
)
SELECT *, CAST(sum(payments) OVER (by_day ROWS 6 PRECEDING) AS BIGINT) AS payments_7d,
       CAST(sum(amount_usd) OVER (by_day ROWS 27 PRECEDING) AS DECIMAL(28, 2)) AS amount_usd_28d,
       CAST(sum(amount_usd) OVER within_month AS DECIMAL(28, 2)) AS amount_usd_mtd,
       payments / nullif(lag(payments, 7) OVER by_day, 0) - 1 AS week_change
FROM daily
WINDOW by_day AS (PARTITION BY entity, channel_type ORDER BY create_date),
       within_month AS (PARTITION BY entity, channel_type, date_trunc('month', create_date) ORDER BY create_date)
