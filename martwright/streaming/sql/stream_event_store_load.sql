SELECT event_id, message_id, ingest_ts, event_type, event_received_at, amount FROM loaded_messages
