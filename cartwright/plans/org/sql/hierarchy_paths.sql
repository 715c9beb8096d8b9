SELECT employee_id,
    CASE WHEN next_id IS NULL THEN 'rooted' WHEN list_contains(met, next_id) THEN 'cyclic'
        ELSE 'orphaned' END AS status,
    CASE WHEN status <> 'cyclic' THEN reached END AS top_id,
    CASE WHEN status <> 'cyclic' THEN walk.depth END AS depth,
    CASE WHEN status <> 'cyclic' THEN list_reverse(met) END AS path
FROM walk
QUALIFY walk.depth = max(walk.depth) OVER (PARTITION BY employee_id)
