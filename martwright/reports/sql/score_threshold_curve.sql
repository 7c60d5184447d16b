WITH scored AS (SELECT risk_score, is_fraud FROM payments WHERE risk_score BETWEEN 0 AND 1000)
SELECT threshold, count(*) AS flagged, count(*) FILTER (is_fraud) AS frauds_flagged,
       frauds_flagged / flagged AS flag_precision,
       frauds_flagged / nullif((SELECT count(*) FROM scored WHERE is_fraud), 0) AS fraud_recall,
       (flagged - frauds_flagged) / nullif((SELECT count(*) FROM scored WHERE NOT is_fraud), 0) AS false_positive_rate
FROM (SELECT DISTINCT risk_score AS threshold FROM scored) JOIN scored ON risk_score >= threshold
GROUP BY threshold
