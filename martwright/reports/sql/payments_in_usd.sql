SELECT lifecycle_id, received_date, sender_transaction_currency, amount, rate_date, usd_rate,
       CAST(round(CAST(amount AS DECIMAL(24, 2)) * usd_rate, 2) AS DECIMAL(28, 2)) AS amount_usd
FROM payments LEFT JOIN rates_in_force USING (sender_transaction_currency, received_date)
