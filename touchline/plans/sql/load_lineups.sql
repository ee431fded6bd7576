-- uses: loaded_lineups
SELECT * EXCLUDE (home_key, away_key, lineup_date) FROM loaded_lineups
