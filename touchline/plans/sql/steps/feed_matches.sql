-- uses: valid_games
SELECT * FROM valid_games
QUALIFY game_id = min(game_id) OVER (PARTITION BY league, season, date, home_team, away_team)
