SELECT employee_id, next_id AS ancestor_id, depth + 1 AS depth
FROM walk
WHERE next_id IS NOT NULL AND NOT list_contains(met, next_id)
