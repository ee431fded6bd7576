-- uses: first_games
SELECT src_order, league, season, game_id, team_title AS team, player, time AS minutes, goals,
       shots, kp AS key_passes, xg, xgchain AS xg_chain, xgbuildup AS xg_buildup
FROM player_feed
SEMI JOIN first_games USING (league, season, game_id)
