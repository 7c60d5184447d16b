WITH calendar AS (
    SELECT currency,
           CAST(unnest(generate_series(DATE '2023-10-01', DATE '2024-07-03', INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM (SELECT currency FROM exchange_rates UNION SELECT sender_transaction_currency FROM initiations)
    WHERE currency IS NOT NULL
), rated AS (
    SELECT c.currency, calendar_date, arg_max(usd_rate, rate_date) AS usd_rate,
           CAST(calendar_date - max(rate_date) AS INTEGER) AS rate_age_days
    FROM calendar c
    LEFT JOIN exchange_rates r ON r.currency = c.currency AND rate_date <= calendar_date AND usd_rate IS NOT NULL
    GROUP BY c.currency, calendar_date
)
SELECT *, CASE WHEN usd_rate IS NULL THEN 'missing' WHEN rate_age_days > 4 THEN 'stale' ELSE 'ok' END AS rate_status,
       (SELECT count(DISTINCT event_id) FROM initiations
        WHERE sender_transaction_currency = currency AND received_date = calendar_date) AS initiations
FROM rated
