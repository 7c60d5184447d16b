WITH gaps AS (
    SELECT entity, lag(ingest_ts) OVER (PARTITION BY entity ORDER BY ingest_ts) AS gap_start, ingest_ts AS gap_end
    FROM (SELECT DISTINCT entity, ingest_ts FROM event_store WHERE entity IS NOT NULL)
    QUALIFY gap_end > gap_start + INTERVAL 2 HOUR
)
SELECT g.entity, gap_start, gap_end, count(DISTINCT event_id) AS held_events
FROM gaps g LEFT JOIN typed_events e ON e.entity = g.entity AND received > gap_start AND received < gap_end
GROUP BY ALL
