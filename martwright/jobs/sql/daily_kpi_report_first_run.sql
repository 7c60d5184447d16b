WITH spec AS (SELECT first_day FROM report_specs WHERE report_name = 'Daily_KPI_Report'),
latest AS (
    SELECT * FROM initiations JOIN spec ON ingest_ts >= first_day AND received >= first_day
    WHERE ingest_ts < '2024-07-01' AND received < '2024-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY lifecycle_id ORDER BY event_occurred_at DESC NULLS LAST, event_id DESC, ingest_ts DESC) = 1
), losses AS (
    SELECT lifecycle_id, sum(loss_usd) AS loss_amt, count(loss_usd) AS loss_cnt
    FROM manual_auths JOIN spec ON ingest_ts >= first_day
    WHERE ingest_ts < '2024-07-01'
    GROUP BY lifecycle_id
)
SELECT received_date AS create_date, channel AS channel_subtype, count(*) AS count_of_payments,
       CAST(sum(round(CAST(amount AS DECIMAL(24, 2)) * usd_rate, 2)) AS DECIMAL(28, 2)) AS transaction_amount_usd,
       CAST(sum(loss_amt) AS DECIMAL(28, 2)) AS mnly_auth_loss_amt,
       CAST(coalesce(sum(loss_cnt), 0) AS BIGINT) AS mnly_auth_loss_cnt
FROM latest
LEFT JOIN losses USING (lifecycle_id)
LEFT JOIN rates_in_force USING (sender_transaction_currency, received_date)
LEFT JOIN office_channels ON lookup_key = office_id
GROUP BY ALL
