WITH
in_window AS (
    SELECT e.* FROM typed_events e JOIN next_window w
      ON ingest_ts >= w.start_time AND ingest_ts < w.end_time AND received >= w.start_time AND received < w.end_time
    QUALIFY row_number() OVER (
        PARTITION BY type, lifecycle_id ORDER BY event_occurred_at DESC NULLS LAST, event_id DESC, ingest_ts DESC) = 1
),
alerts AS (
    SELECT u.* FROM alert_updates u JOIN next_window w ON ingest_ts >= w.start_time AND ingest_ts < w.end_time
    QUALIFY row_number() OVER (PARTITION BY lifecycle_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
),
frauds AS (
    SELECT lifecycle_id, last(fraud_type ORDER BY claim_id) AS fraud_type,
           CAST(coalesce(sum(loss_usd), 0) AS DECIMAL(28, 2)) AS fraud_loss_usd
    FROM fraud_claims JOIN next_window w ON ingest_ts >= w.start_time AND ingest_ts < w.end_time
    WHERE fraud_indicator GROUP BY lifecycle_id
),
channels AS (
    SELECT * FROM office_channels
    QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY updated_at DESC NULLS LAST, channel DESC NULLS LAST) = 1
)
SELECT * FROM rule_mart
WHERE (report_name = 'Daily_KPI_Report' AND create_timestamp >= (SELECT start_time FROM next_window)) IS NOT TRUE
UNION ALL BY NAME
SELECT 'Daily_KPI_Report' AS report_name, p.received AS create_timestamp, p.entity, p.portfolio, p.risk_channel,
       p.payment_class, coalesce(profile.portfolio, p.portfolio) AS final_portfolio, p.channel_type, p.payment_source,
       p.outcome_decision, coalesce(profile.country_code, p.country_code) AS country_code,
       coalesce(profile.customer_type, p.customer_type) AS customer_type, flag AS new_beneficiary_flag,
       p.receiver_transaction_currency, p.sender_transaction_currency, p.transaction_type,
       CAST(round(CAST(p.amount AS DECIMAL(24, 2)) * usd_rate, 2) AS DECIMAL(28, 2)) AS transaction_amount_usd,
       CAST(1 AS BIGINT) AS count_of_payments, loss_amt AS mnly_auth_loss_amt,
       coalesce(loss_cnt, 0) AS mnly_auth_loss_cnt, channel AS channel_subtype,
       TIMESTAMP '2024-07-01' AS load_datetime, p.lifecycle_id,
       lower(challenge.outcome_decision) AS challenge_result, lower(review.outcome_decision) AS review_result,
       lower(coalesce(review.outcome_decision, p.outcome_decision)) AS screening_decision,
       settled.event_occurred_at AS settled_at, cancelled.event_occurred_at AS cancelled_at,
       returned.event_occurred_at AS returned_at, a.update_id IS NOT NULL AS alert_indicator, a.alert_status,
       a.final_decision, f.lifecycle_id IS NOT NULL AS fraud_indicator, f.fraud_type, f.fraud_loss_usd
FROM next_payments p
LEFT JOIN rates_in_force USING (sender_transaction_currency, received_date)
LEFT JOIN next_flags n ON n.lifecycle_id = p.lifecycle_id
LEFT JOIN channels ON lookup_key = p.office_id
LEFT JOIN next_profiles ON profiled_id IS NOT DISTINCT FROM p.lifecycle_id
LEFT JOIN next_losses l ON l.lifecycle_id = p.lifecycle_id
LEFT JOIN alerts a ON a.lifecycle_id = p.lifecycle_id
LEFT JOIN frauds f ON f.lifecycle_id = p.lifecycle_id
LEFT JOIN in_window challenge ON challenge.lifecycle_id = p.lifecycle_id AND challenge.type = 'step_up_challenge'
LEFT JOIN in_window review ON review.lifecycle_id = p.lifecycle_id AND review.type = 'transfer_review'
LEFT JOIN in_window settled ON settled.lifecycle_id = p.lifecycle_id AND settled.type = 'transfer_settlement'
LEFT JOIN in_window cancelled ON cancelled.lifecycle_id = p.lifecycle_id AND cancelled.type = 'transfer_cancellation'
LEFT JOIN in_window returned ON returned.lifecycle_id = p.lifecycle_id AND returned.type = 'transfer_return'
