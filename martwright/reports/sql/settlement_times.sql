SELECT create_month, payment_source, count(*) AS payments, count(seconds) AS settled,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.95) AS p95_seconds
FROM (
    SELECT i.received_month AS create_month, i.payment_source,
           (epoch_us(s.event_occurred_at) - epoch_us(i.event_occurred_at)) // 1000000 AS seconds
    FROM payments i
    LEFT JOIN last_of_types s ON s.lifecycle_id = i.lifecycle_id AND s.type = 'transfer_settlement'
)
GROUP BY create_month, payment_source
