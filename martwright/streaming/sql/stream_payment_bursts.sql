WITH attempts AS (
    SELECT *, event_occurred_at > lag(event_occurred_at) OVER (PARTITION BY customer_id ORDER BY event_occurred_at)
                                  + INTERVAL 10 MINUTE AS follows_gap
    FROM initiations WHERE customer_id IS NOT NULL AND lifecycle_id IS NOT NULL AND event_occurred_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY customer_id ORDER BY event_occurred_at) AS burst
    FROM attempts
)
SELECT customer_id, min(event_occurred_at) AS burst_start, max(event_occurred_at) AS burst_end,
       count(DISTINCT lifecycle_id) AS lifecycles, count(DISTINCT beneficiary_id) AS beneficiaries,
       max(risk_score) AS max_score
FROM numbered
GROUP BY customer_id, burst HAVING lifecycles >= 3
