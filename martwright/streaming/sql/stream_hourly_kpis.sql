WITH accepted AS (
    SELECT DISTINCT event_id, received, lower(outcome_decision) AS outcome_decision, sender_transaction_currency, amount
    FROM initiations WHERE ingest_ts <= received + INTERVAL 120 DAY
)
SELECT date_trunc('hour', received) AS hour_start, outcome_decision, sender_transaction_currency,
       count(*) AS initiations, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, max(amount) AS max_amount
FROM accepted
GROUP BY ALL
