SELECT lifecycle_id, event_id, received AS create_timestamp, outcome_decision, amount,
       (SELECT channel FROM office_channels WHERE lookup_key = office_id
        ORDER BY updated_at DESC NULLS LAST, channel DESC NULLS LAST LIMIT 1) AS channel_subtype
FROM payments
