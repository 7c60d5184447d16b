SELECT message_id, coalesce(m.fault, if(l.event_id IS NULL, 'repeat', 'loaded')) AS disposition,
       l.event_id, l.lifecycle_id, l.event_type, l.event_occurred_at, l.event_received_at, l.amount
FROM checked_messages m LEFT JOIN loaded_messages l USING (message_id)
