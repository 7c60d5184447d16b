WITH steps AS (
    SELECT lifecycle_id, type AS from_type, lead(type) OVER in_order AS to_type,
           (epoch_us(lead(event_occurred_at) OVER in_order) - epoch_us(event_occurred_at)) / 1e6 AS seconds
    FROM first_deliveries
    WHERE lifecycle_id IS NOT NULL AND type IS NOT NULL AND event_occurred_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY lifecycle_id ORDER BY event_occurred_at, event_id)
)
SELECT from_type, to_type, count(*) AS step_count, count(DISTINCT lifecycle_id) AS lifecycles,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS step_share, avg(seconds) AS mean_seconds
FROM steps
GROUP BY from_type, to_type
