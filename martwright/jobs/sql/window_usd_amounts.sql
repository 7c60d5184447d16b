SELECT lifecycle_id, sender_transaction_currency, amount, usd_rate,
       CAST(round(CAST(amount AS DECIMAL(24, 2)) * usd_rate, 2) AS DECIMAL(28, 2)) AS transaction_amount_usd
FROM next_payments LEFT JOIN rates_in_force USING (sender_transaction_currency, received_date)
