WITH known AS (
    SELECT *, lower(outcome_decision) = 'decline' AS is_declined,
           EXISTS (FROM fraud_claims c
                   WHERE c.lifecycle_id = i.lifecycle_id AND fraud_indicator AND c.ingest_ts < cutoff) AS is_fraud
    FROM initiations i
    JOIN (VALUES (true, DATE '2024-06-01'), (false, DATE '2024-07-01')) AS states (is_before, cutoff)
      ON ingest_ts < cutoff
    WHERE lifecycle_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cutoff, lifecycle_id ORDER BY event_occurred_at DESC NULLS LAST, event_id DESC, ingest_ts DESC) = 1
)
SELECT received_date AS create_date, entity,
       count(*) FILTER (is_before) AS payments_before, count(*) FILTER (NOT is_before) AS payments_after,
       count(*) FILTER (is_declined AND is_before) AS declined_before,
       count(*) FILTER (is_declined AND NOT is_before) AS declined_after,
       count(*) FILTER (is_fraud AND is_before) AS frauds_before,
       count(*) FILTER (is_fraud AND NOT is_before) AS frauds_after
FROM known WHERE received < '2024-06-01'
GROUP BY received_date, entity
HAVING payments_before != payments_after OR declined_before != declined_after OR frauds_before != frauds_after
