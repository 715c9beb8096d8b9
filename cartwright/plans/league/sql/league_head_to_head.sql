SELECT team_id AS team1, opponent_id AS team2, count(*) AS played,
    count(*) FILTER (points = 1) AS draws, sum(points)::BIGINT AS team1_points,
    sum(opponent_points)::BIGINT AS team2_points, sum(scored)::BIGINT AS team1_goals,
    sum(conceded)::BIGINT AS team2_goals, max(match_id) AS last_match_id
FROM game
WHERE team_id < opponent_id
GROUP BY 1, 2
