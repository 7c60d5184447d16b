WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY updated_at, update_id) AS place
    FROM (SELECT DISTINCT * FROM alert_updates WHERE updated_at IS NOT NULL)
), closings AS (
    SELECT * FROM numbered WHERE alert_status = 'closed' QUALIFY place = min(place) OVER (PARTITION BY alert_id)
), handled AS (
    SELECT CAST(date_trunc('month', o.updated_at) AS DATE) AS open_month, o.queue_name, c.final_decision,
           (epoch_us(c.updated_at) - epoch_us(o.updated_at)) // 1000000 AS seconds,
           EXISTS (FROM numbered n WHERE n.alert_id = o.alert_id AND n.alert_status = 'open' AND n.place > c.place)
               AS is_reopened
    FROM numbered o LEFT JOIN closings c ON c.alert_id = o.alert_id
    WHERE o.place = 1
), ranked AS (
    SELECT *, count(seconds) OVER (PARTITION BY open_month, queue_name ORDER BY seconds) AS at_or_below,
           count(seconds) OVER (PARTITION BY open_month, queue_name) AS size
    FROM handled
)
SELECT open_month, queue_name, count(*) AS alerts, count(seconds) AS closed_alerts,
       count(*) FILTER (final_decision = 'block') AS blocked, count(*) FILTER (is_reopened) AS reopened,
       min(seconds) FILTER (100 * at_or_below >= 50 * size) AS median_seconds,
       min(seconds) FILTER (100 * at_or_below >= 90 * size) AS p90_seconds
FROM ranked
GROUP BY ALL
