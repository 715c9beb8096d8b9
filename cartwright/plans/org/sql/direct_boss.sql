SELECT own.employee_id, own.employee_name, boss.employee_name AS boss_name
FROM employees own LEFT JOIN employees boss ON boss.employee_id = own.manager_id
