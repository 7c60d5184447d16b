SELECT CAST(create_timestamp AS DATE) AS create_date,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       CAST(coalesce(sum(transaction_amount_usd) FILTER (NOT is_after), 0) AS DECIMAL(28, 2)) AS usd_before,
       CAST(coalesce(sum(transaction_amount_usd) FILTER (is_after), 0) AS DECIMAL(28, 2)) AS usd_after
FROM (SELECT *, false AS is_after FROM rule_mart UNION ALL BY NAME SELECT *, true AS is_after FROM next_mart)
WHERE report_name = 'Daily_KPI_Report'
GROUP BY 1
HAVING rows_before != rows_after OR usd_before != usd_after
