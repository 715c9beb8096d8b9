SELECT top_id, depth, count(*) AS headcount, coalesce(sum(salary), 0)::BIGINT AS payroll,
    min(salary) AS lowest_salary, max(salary) AS highest_salary,
    count(*) FILTER (salary > direct_salary) AS above_direct_boss,
    count(*) FILTER (salary > best_salary) AS above_all_bosses
FROM (
    SELECT employee_id, salary, max(reached) FILTER (next_id IS NULL) AS top_id,
        max(walk.depth) AS depth, max(reached_salary) FILTER (walk.depth = 1) AS direct_salary,
        max(reached_salary) FILTER (walk.depth > 0) AS best_salary
    FROM walk GROUP BY 1, 2)
WHERE top_id IS NOT NULL
GROUP BY 1, 2
