WITH played AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_id) AS game_no,
        CASE points WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END AS letter
    FROM game WHERE team_id <> opponent_id
)
SELECT team_id, match_id, points, (sum(points) OVER so_far)::BIGINT AS running_points,
    string_agg(letter, '') OVER (so_far ROWS 4 PRECEDING) AS form,
    game_no - coalesce(max(game_no) FILTER (letter = 'L') OVER so_far, 0) AS unbeaten_run
FROM played
WINDOW so_far AS (PARTITION BY team_id ORDER BY match_id)
