WITH RECURSIVE links AS (SELECT lifecycle_id, parent_lifecycle_id FROM payments),
descendants AS (
    SELECT lifecycle_id, lifecycle_id AS root_lifecycle_id, 0 AS chain_depth,
           if(parent_lifecycle_id IS NULL, 'complete', 'broken') AS state
    FROM links l WHERE NOT EXISTS (FROM links parent WHERE parent.lifecycle_id = l.parent_lifecycle_id)
    UNION ALL
    SELECT l.lifecycle_id, root_lifecycle_id, chain_depth + 1, state
    FROM descendants d JOIN links l ON l.parent_lifecycle_id = d.lifecycle_id
)
SELECT lifecycle_id, root_lifecycle_id, chain_depth, coalesce(state, 'loop') AS chain_state
FROM links LEFT JOIN descendants USING (lifecycle_id)
WHERE parent_lifecycle_id IS NOT NULL
