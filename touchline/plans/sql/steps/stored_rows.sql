SELECT 'matches' AS table_name, id, league, season, id AS match_id FROM stored_matches
UNION ALL SELECT 'player_stats', id, league, season, match_id FROM stored_player_stats
UNION ALL SELECT 'lineups', id, league, season, match_id FROM stored_lineups
