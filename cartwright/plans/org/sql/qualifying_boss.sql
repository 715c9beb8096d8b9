SELECT employee_id, min(boss_id) AS boss_id
FROM employees LEFT JOIN better_paid USING (employee_id)
GROUP BY employee_id
