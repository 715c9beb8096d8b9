SELECT employee_id, boss_id, depth, boss_salary
FROM employees LEFT JOIN better_paid USING (employee_id)
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY depth) = 1
