SELECT reached AS manager_id, count(*) FILTER (depth = 1) AS direct_reports,
    count(*) AS all_reports, coalesce(sum(salary), 0)::BIGINT AS payroll, max(depth) AS levels_below
FROM walk
WHERE depth > 0
GROUP BY reached
