SELECT 'matches' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after FROM stored_matches
UNION ALL SELECT 'player_stats', count(*), 0 FROM stored_player_stats
UNION ALL SELECT 'lineups', count(*), 0 FROM stored_lineups
