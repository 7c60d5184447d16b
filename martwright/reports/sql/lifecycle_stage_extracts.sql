SELECT i.lifecycle_id, i.event_id, lower(i.outcome_decision) AS initial_decision,
       lower(c.outcome_decision) AS challenge_result, lower(r.outcome_decision) AS review_result,
       coalesce(review_result, initial_decision) AS final_decision, s.event_occurred_at AS settled_at,
       (final_decision = 'decline' AND s.event_id IS NOT NULL) IS TRUE AS settled_despite_decline
FROM spring_extracts i
LEFT JOIN spring_extracts c ON c.lifecycle_id = i.lifecycle_id AND c.type = 'step_up_challenge'
LEFT JOIN spring_extracts r ON r.lifecycle_id = i.lifecycle_id AND r.type = 'transfer_review'
LEFT JOIN spring_extracts s ON s.lifecycle_id = i.lifecycle_id AND s.type = 'transfer_settlement'
WHERE i.type = 'transfer_initiation' AND i.lifecycle_id IS NOT NULL
