WITH labelled AS (
    SELECT coalesce(nullif(entity, ''), 'unknown') AS entity, create_month,
           coalesce(nullif(customer_type, ''), 'unknown') AS customer_type,
           if(lower(outcome_decision) IN ('approve', 'review', 'decline'), lower(outcome_decision), 'other') AS outcome,
           coalesce(count_of_payments, 0) AS payments, coalesce(transaction_amount_usd, 0) AS usd
    FROM kpi_rows WHERE create_timestamp IS NOT NULL
)
SELECT entity, create_month, customer_type,
       CAST(sum(if(outcome = 'approve', payments, 0)) AS BIGINT) AS approved_cnt,
       CAST(sum(if(outcome = 'review', payments, 0)) AS BIGINT) AS reviewed_cnt,
       CAST(sum(if(outcome = 'decline', payments, 0)) AS BIGINT) AS declined_cnt,
       CAST(sum(if(outcome = 'other', payments, 0)) AS BIGINT) AS other_cnt,
       CAST(sum(if(outcome = 'approve', usd, 0)) AS DECIMAL(28, 2)) AS approved_usd,
       CAST(sum(if(outcome = 'review', usd, 0)) AS DECIMAL(28, 2)) AS reviewed_usd,
       CAST(sum(if(outcome = 'decline', usd, 0)) AS DECIMAL(28, 2)) AS declined_usd,
       CAST(sum(if(outcome = 'other', usd, 0)) AS DECIMAL(28, 2)) AS other_usd
FROM labelled
GROUP BY ALL
