-- uses: counted_matches
SELECT id, league, season, date, home_team, away_team FROM counted_matches WHERE player_rows = 0
