SELECT lifecycle_id, event_id, office_id, channel AS channel_subtype
FROM next_payments LEFT JOIN office_channels ON lookup_key = office_id
