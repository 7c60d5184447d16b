WITH states AS (
    SELECT CAST(day AS DATE) AS backlog_date, alert_status, queue_name,
           min(CAST(updated_at AS DATE)) OVER (PARTITION BY day, alert_id) AS opened_on
    FROM generate_series(DATE '2023-10-01', DATE '2024-07-03', INTERVAL 1 DAY) AS days (day)
    JOIN alert_updates ON CAST(updated_at AS DATE) <= day AND alert_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, alert_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT backlog_date, queue_name, count(*) AS open_alerts,
       CAST(max(backlog_date - opened_on) AS INTEGER) AS oldest_age_days
FROM states WHERE alert_status != 'closed'
GROUP BY backlog_date, queue_name
