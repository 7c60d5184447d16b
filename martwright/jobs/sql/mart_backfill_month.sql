WITH latest AS (
    SELECT * FROM initiations
    WHERE received >= '2024-01-01' AND received < '2024-02-01' AND ingest_ts < '2024-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY lifecycle_id ORDER BY event_occurred_at DESC NULLS LAST, event_id DESC, ingest_ts DESC) = 1
)
SELECT report_name, create_timestamp, lifecycle_id, outcome_decision, channel_subtype, load_datetime
FROM rule_mart
WHERE (report_name = 'Daily_KPI_Report' AND create_timestamp >= '2024-01-01' AND create_timestamp < '2024-02-01')
      IS NOT TRUE
UNION ALL
SELECT 'Daily_KPI_Report', received, lifecycle_id, outcome_decision, channel, TIMESTAMP '2024-07-01'
FROM latest LEFT JOIN office_channels ON lookup_key = office_id
