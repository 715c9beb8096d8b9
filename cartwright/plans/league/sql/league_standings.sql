SELECT team_id, team_name, coalesce(sum(points), 0)::BIGINT AS points
FROM teams LEFT JOIN game USING (team_id)
GROUP BY 1, 2
