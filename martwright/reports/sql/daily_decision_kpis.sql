SELECT received_date AS create_date, entity, channel_type, count(*) AS payments,
       count(DISTINCT customer_id) AS customers,
       count(*) FILTER (lower(outcome_decision) = 'approve') AS approved,
       count(*) FILTER (lower(outcome_decision) = 'review') AS reviewed,
       count(*) FILTER (lower(outcome_decision) = 'decline') AS declined,
       count(*) - approved - reviewed - declined AS undecided, (reviewed + declined) / count(*) AS intervention_rate,
       avg(risk_score) FILTER (risk_score BETWEEN 0 AND 1000) AS mean_score
FROM payments
GROUP BY received_date, entity, channel_type
