SELECT CAST(grouping(create_month, entity, final_portfolio, channel_subtype) AS INTEGER) AS summed_over,
       create_month, entity, final_portfolio, channel_subtype,
       CAST(coalesce(sum(count_of_payments), 0) AS BIGINT) AS count_of_payments,
       CAST(coalesce(sum(transaction_amount_usd), 0) AS DECIMAL(28, 2)) AS transaction_amount_usd,
       CAST(coalesce(sum(mnly_auth_loss_amt), 0) AS DECIMAL(28, 2)) AS mnly_auth_loss_amt,
       CAST(coalesce(sum(mnly_auth_loss_cnt), 0) AS BIGINT) AS mnly_auth_loss_cnt
FROM kpi_rows
GROUP BY CUBE (create_month, entity, final_portfolio, channel_subtype) HAVING count(*) > 0
