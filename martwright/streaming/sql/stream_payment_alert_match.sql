SELECT DISTINCT event_id, i.lifecycle_id, event_occurred_at, update_id, alert_id, updated_at
FROM initiations i LEFT JOIN alert_updates a
  ON a.lifecycle_id = i.lifecycle_id AND alert_status = 'open'
 AND updated_at BETWEEN event_occurred_at - INTERVAL 1 MINUTE AND event_occurred_at + INTERVAL 1 HOUR
WHERE lower(outcome_decision) IN ('review', 'decline') AND i.lifecycle_id IS NOT NULL AND event_occurred_at IS NOT NULL
