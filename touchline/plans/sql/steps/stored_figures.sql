SELECT league, season, 1 AS matches, coalesce(home_score, 0) + coalesce(away_score, 0) AS goals
FROM stored_matches
UNION ALL BY NAME
SELECT league, season, 1 AS player_rows, minutes, xg::DOUBLE AS xg FROM stored_player_stats
UNION ALL BY NAME
SELECT league, season, 1 AS lineup_rows, is_starter::INTEGER AS starters, fouls_committed AS fouls
FROM stored_lineups
