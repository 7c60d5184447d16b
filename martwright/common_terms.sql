-- Terms that the statements in the packages' sql folders share.
WITH
typed_events AS (
    SELECT *, lower(event_type) AS type, epoch_ms(event_received_at) AS received,
           CAST(epoch_ms(event_received_at) AS DATE) AS received_date,
           CAST(date_trunc('month', epoch_ms(event_received_at)) AS DATE) AS received_month
    FROM event_store
),
initiations AS (SELECT * FROM typed_events WHERE type = 'transfer_initiation'),
payments AS (
    SELECT *, EXISTS (FROM fraud_claims c WHERE c.lifecycle_id = i.lifecycle_id AND c.fraud_indicator) AS is_fraud
    FROM initiations i
    WHERE lifecycle_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lifecycle_id ORDER BY event_occurred_at DESC NULLS LAST, event_id DESC, ingest_ts DESC) = 1
),
last_of_types AS (
    SELECT * FROM typed_events
    QUALIFY row_number() OVER (
        PARTITION BY type, lifecycle_id ORDER BY event_occurred_at DESC NULLS LAST, event_id DESC, ingest_ts DESC) = 1
),
payment_rules AS (
    SELECT DISTINCT lifecycle_id, is_fraud, rule_name
    FROM (SELECT lifecycle_id, is_fraud, unnest(triggered_rules) AS rule_name FROM payments)
    WHERE rule_name IS NOT NULL
),
first_deliveries AS (
    SELECT * FROM typed_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts) = 1
),
rates_in_force AS (
    SELECT used.*, max(r.rate_date) AS rate_date, arg_max(r.usd_rate, r.rate_date) AS usd_rate
    FROM (SELECT DISTINCT sender_transaction_currency, received_date FROM typed_events) used
    JOIN exchange_rates r
      ON r.currency = used.sender_transaction_currency AND r.rate_date <= used.received_date AND r.usd_rate IS NOT NULL
    GROUP BY ALL
),
kpi_rows AS (
    SELECT *, CAST(create_timestamp AS DATE) AS create_date,
           CAST(date_trunc('month', create_timestamp) AS DATE) AS create_month
    FROM rule_mart WHERE report_name = 'Daily_KPI_Report'
),
next_window AS (
    SELECT CAST(CAST(max(end_time) AS DATE) - 120 AS TIMESTAMP) AS start_time, TIMESTAMP '2024-07-01' AS end_time
    FROM report_control WHERE report_name = 'Daily_KPI_Report' AND status = 'Done'
),
next_extract AS (
    SELECT i.* FROM initiations i JOIN next_window w
      ON ingest_ts >= w.start_time AND ingest_ts < w.end_time AND received >= w.start_time AND received < w.end_time
),
next_payments AS (
    SELECT * FROM next_extract
    QUALIFY row_number() OVER (
        PARTITION BY lifecycle_id ORDER BY event_occurred_at DESC NULLS LAST, event_id DESC, ingest_ts DESC) = 1
),
next_losses AS (
    SELECT lifecycle_id, CAST(sum(loss_usd) AS DECIMAL(28, 2)) AS loss_amt, count(loss_usd) AS loss_cnt
    FROM manual_auths JOIN next_window w ON ingest_ts >= w.start_time AND ingest_ts < w.end_time
    GROUP BY lifecycle_id
),
next_flags AS (
    SELECT lifecycle_id, if(row_number() OVER (
        PARTITION BY customer_id, beneficiary_id ORDER BY event_received_at, lifecycle_id) = 1, 'Y', 'N') AS flag
    FROM (
        SELECT * FROM initiations WHERE lifecycle_id IS NOT NULL AND ingest_ts < '2024-07-01'
        QUALIFY row_number() OVER (
            PARTITION BY lifecycle_id ORDER BY event_occurred_at DESC NULLS LAST, event_id DESC, ingest_ts DESC) = 1
    )
    WHERE customer_id IS NOT NULL AND beneficiary_id IS NOT NULL AND event_received_at IS NOT NULL
),
next_profiles AS (
    SELECT p.lifecycle_id AS profiled_id, c AS profile
    FROM next_payments p JOIN customer_profiles c
      ON c.customer_id = p.customer_id AND c.valid_from <= p.received AND c.ingest_ts < '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY p.lifecycle_id ORDER BY valid_from DESC, change_id DESC) = 1
        AND NOT is_deleted
),
next_mart_rows AS (
    SELECT 'Daily_KPI_Report' AS report_name, received AS create_timestamp, entity, portfolio, risk_channel,
           payment_class, coalesce(profile.portfolio, portfolio) AS final_portfolio, channel_type, payment_source,
           outcome_decision, country_code, customer_type, flag AS new_beneficiary_flag, receiver_transaction_currency,
           sender_transaction_currency, transaction_type,
           CAST(round(CAST(amount AS DECIMAL(24, 2)) * usd_rate, 2) AS DECIMAL(28, 2)) AS transaction_amount_usd,
           CAST(1 AS BIGINT) AS count_of_payments, loss_amt AS mnly_auth_loss_amt,
           coalesce(loss_cnt, 0) AS mnly_auth_loss_cnt, channel AS channel_subtype,
           TIMESTAMP '2024-07-01' AS load_datetime, lifecycle_id
    FROM next_payments
    LEFT JOIN rates_in_force USING (sender_transaction_currency, received_date)
    LEFT JOIN next_losses USING (lifecycle_id)
    LEFT JOIN next_flags USING (lifecycle_id)
    LEFT JOIN next_profiles ON profiled_id IS NOT DISTINCT FROM lifecycle_id
    LEFT JOIN office_channels ON lookup_key = office_id
),
next_mart AS (
    SELECT * FROM rule_mart
    WHERE (report_name = 'Daily_KPI_Report' AND create_timestamp >= (SELECT start_time FROM next_window)) IS NOT TRUE
    UNION ALL BY NAME
    SELECT * FROM next_mart_rows
),
spring_extracts AS (
    SELECT * FROM typed_events
    WHERE ingest_ts >= '2024-02-29' AND ingest_ts < '2024-07-01'
      AND received >= '2024-02-29' AND received < '2024-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY type, lifecycle_id ORDER BY event_occurred_at DESC NULLS LAST, event_id DESC, ingest_ts DESC) = 1
),
checked_messages AS (
    SELECT message_id, ingest_ts,
           CASE WHEN regexp_full_match(doc -> 'event_id', '-?\d+') THEN TRY_CAST(doc ->> 'event_id' AS BIGINT)
           END AS event_id,
           CASE WHEN regexp_full_match(doc -> 'lifecycle_id', '-?\d+') THEN TRY_CAST(doc ->> 'lifecycle_id' AS BIGINT)
           END AS lifecycle_id,
           CASE WHEN json_type(doc, 'event_type') = 'VARCHAR' THEN doc ->> 'event_type' END AS event_type,
           TRY_CAST(regexp_replace(doc ->> 'event_occurred_at', '(T\d\d:\d\d)Z', '\1:00Z') AS TIMESTAMP)
               AS event_occurred_at,
           CASE WHEN regexp_full_match(doc -> 'event_received_at', '-?\d+')
                THEN TRY_CAST(doc ->> 'event_received_at' AS BIGINT) END AS event_received_at,
           CASE WHEN regexp_full_match(doc -> 'amount', '"-?\d{1,16}(\.\d\d?)?"')
                THEN TRY_CAST(doc ->> 'amount' AS DECIMAL(18, 2)) END AS amount,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN event_id IS NULL THEN 'bad_event_id'
                WHEN event_type IS NULL THEN 'bad_event_type'
                WHEN event_received_at IS NULL AND (doc ->> 'event_received_at') IS NOT NULL THEN 'bad_received_at'
                WHEN amount IS NULL AND (doc ->> 'amount') IS NOT NULL THEN 'bad_amount' END AS fault
    FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM event_inbox)
),
loaded_messages AS (
    SELECT * FROM checked_messages
    WHERE fault IS NULL AND event_id NOT IN (SELECT event_id FROM event_store)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id) = 1
)
