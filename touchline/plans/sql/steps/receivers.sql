-- uses: feed_matches
SELECT * FROM feed_matches
QUALIFY game_id = max(game_id) OVER (PARTITION BY league, season, date, home_key, away_key)
