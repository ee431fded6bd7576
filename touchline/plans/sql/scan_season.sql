SELECT id, league, date, home_team, away_team FROM stored_matches WHERE season = '2023'
