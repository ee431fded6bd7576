-- uses: loaded_players, loaded_lineups
SELECT league, season, date, home_key, away_key, 1 AS player_rows, minutes, xg
FROM loaded_players
UNION ALL BY NAME
SELECT league, season, date, home_key, away_key, 1 AS lineup_rows,
       is_starter::INTEGER AS starters, fouls_committed AS fouls
FROM loaded_lineups
