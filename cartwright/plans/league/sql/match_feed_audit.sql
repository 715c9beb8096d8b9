WITH faulty AS (
    SELECT match_id, 'conflict' AS fault FROM league_matches GROUP BY match_id
    HAVING count(DISTINCT (home_id, away_id, home_goals, away_goals)) > 1
    UNION SELECT match_id, 'self_match' FROM league_matches WHERE home_id = away_id
    UNION SELECT match_id, 'negative_goals' FROM league_matches
    WHERE home_goals < 0 OR away_goals < 0
    UNION SELECT match_id, 'unknown_team' FROM league_matches
    WHERE home_id NOT IN (SELECT team_id FROM teams) OR away_id NOT IN (SELECT team_id FROM teams)
)
SELECT match_id, fault, count(*) AS row_count, min(batch_no) AS first_batch
FROM faulty JOIN league_matches USING (match_id)
GROUP BY 1, 2
