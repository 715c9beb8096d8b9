WITH faulty AS (
    SELECT employee_id, 'unknown_manager' AS fault, NULL::INTEGER AS cycle_length
    FROM employees WHERE manager_id NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT employee_id, 'cycle', depth + 1
    FROM walk WHERE next_id = employee_id AND employee_id = list_min(met)
)
SELECT faulty.*, count(*) AS affected_count
FROM faulty JOIN walk ON walk.reached = faulty.employee_id
GROUP BY ALL
