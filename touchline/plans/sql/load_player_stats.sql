-- uses: loaded_players
SELECT * EXCLUDE (home_key, away_key) FROM loaded_players
