SELECT report_name, CAST(date_trunc('month', create_timestamp) AS DATE) AS create_month,
       count(*) FILTER (NOT moves) AS kept_rows, count(*) FILTER (moves) AS archived_rows,
       CAST(coalesce(sum(transaction_amount_usd) FILTER (NOT moves), 0) AS DECIMAL(28, 2)) AS kept_usd,
       CAST(coalesce(sum(transaction_amount_usd) FILTER (moves), 0) AS DECIMAL(28, 2)) AS archived_usd
FROM (SELECT *, (report_name = 'Daily_KPI_Report' AND create_timestamp < '2024-01-01') IS TRUE AS moves FROM rule_mart)
GROUP BY ALL
