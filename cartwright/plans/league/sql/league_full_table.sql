SELECT team_id, team_name, row_number() OVER (ORDER BY sum(game.points) DESC, team_id) AS position,
    count(*) AS played, count(*) FILTER (game.points = 3) AS wins,
    count(*) FILTER (game.points = 1) AS draws, count(*) FILTER (game.points = 0) AS losses,
    sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
    sum(game.points)::BIGINT AS points
FROM teams JOIN game USING (team_id)
GROUP BY 1, 2
