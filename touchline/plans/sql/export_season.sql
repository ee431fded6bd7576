-- uses: counted_matches
SELECT id, league, date, home_team, away_team, player_rows, lineup_rows
FROM counted_matches
WHERE season = '2023'
