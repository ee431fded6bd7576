-- uses: first_games
SELECT league, season, * EXCLUDE (league, season, fetched_at) FROM first_games
