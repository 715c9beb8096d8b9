SELECT * EXCLUDE (home_points, away_points) FROM counted_match
