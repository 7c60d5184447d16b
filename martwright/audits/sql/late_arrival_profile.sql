WITH lags AS (
    SELECT CAST(date_trunc('month', ingest_ts) AS DATE) AS ingest_month, type AS event_type,
           epoch_us(ingest_ts) // 1000 - event_received_at AS lag_ms
    FROM first_deliveries WHERE event_received_at IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY ingest_month, event_type ORDER BY lag_ms) AS at_or_below,
           count(*) OVER (PARTITION BY ingest_month, event_type) AS size
    FROM lags
)
SELECT ingest_month, event_type, count(*) AS event_count, count(*) FILTER (lag_ms < 0) AS early,
       count(*) FILTER (lag_ms > 3600000) AS over_1h, count(*) FILTER (lag_ms > 86400000) AS over_1d,
       count(*) FILTER (lag_ms > 10368000000) AS over_120d,
       min(lag_ms) FILTER (100 * at_or_below >= 50 * size) AS p50_ms,
       min(lag_ms) FILTER (100 * at_or_below >= 99 * size) AS p99_ms, max(lag_ms) AS max_ms
FROM ranked
GROUP BY ALL
