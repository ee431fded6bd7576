-- uses: feed_matches
SELECT * FROM feed_matches
ANTI JOIN stored_matches USING (league, season, date, home_team, away_team)
