SELECT CAST(create_timestamp AS DATE) AS create_date, entity, portfolio, risk_channel, payment_class, channel_type,
       payment_source, outcome_decision, country_code, customer_type, receiver_transaction_currency,
       sender_transaction_currency, transaction_type, channel_subtype, count(*) AS count_of_payments,
       sum(transaction_amount_usd) AS transaction_amount_usd, sum(mnly_auth_loss_amt) AS mnly_auth_loss_amt,
       CAST(sum(mnly_auth_loss_cnt) AS BIGINT) AS mnly_auth_loss_cnt
FROM next_mart_rows
GROUP BY ALL
