WITH milestones AS (
    SELECT lifecycle_id,
           min(event_occurred_at) FILTER (
               type IN ('transfer_initiation', 'transfer_review') AND lower(outcome_decision) = 'approve'
           ) AS approved_at,
           min(event_occurred_at) FILTER (type IN ('transfer_settlement', 'transfer_cancellation')) AS ended_at
    FROM typed_events WHERE lifecycle_id IS NOT NULL
    GROUP BY lifecycle_id
)
SELECT *, if(ended_at IS NULL, 'still_open', 'ended_late') AS finding
FROM milestones
WHERE approved_at + INTERVAL 48 HOUR < '2024-07-04' AND (ended_at IS NULL OR ended_at > approved_at + INTERVAL 48 HOUR)
