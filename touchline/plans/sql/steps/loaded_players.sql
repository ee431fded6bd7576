-- uses: typed_players, receivers
SELECT src_order, p.league, p.season, r.date, r.home_team, r.away_team,
       p.* EXCLUDE (src_order, league, season, game_id), r.home_key, r.away_key
FROM typed_players p
JOIN valid_games g USING (league, season, game_id)
JOIN receivers r USING (league, season, date, home_key, away_key)
WHERE team IS NOT NULL AND player_name IS NOT NULL
