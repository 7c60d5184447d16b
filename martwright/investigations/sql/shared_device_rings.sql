WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, device_id FROM event_store WHERE customer_id IS NOT NULL AND device_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM uses a JOIN uses b ON a.device_id = b.device_id AND a.customer_id != b.customer_id
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.customer_id, l.other FROM reachable r JOIN links l ON l.customer_id = r.other
), members AS (
    SELECT customer_id, min(other) AS ring_id FROM reachable GROUP BY customer_id
), rings AS (
    SELECT ring_id, count(DISTINCT customer_id) AS ring_size, count(DISTINCT device_id) AS ring_devices,
           count(DISTINCT c.lifecycle_id) AS ring_frauds
    FROM members JOIN event_store e USING (customer_id)
    LEFT JOIN fraud_claims c ON c.lifecycle_id = e.lifecycle_id AND fraud_indicator
    WHERE device_id IS NOT NULL
    GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id)
