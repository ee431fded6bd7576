WITH ids AS (SELECT league, season, id AS match_id FROM stored_matches),
     stats AS (SELECT league, season, match_id FROM stored_player_stats WHERE match_id IS NOT NULL)
SELECT league, season, 'missing_stats' AS check_name, match_id FROM (FROM ids EXCEPT FROM stats)
UNION ALL
SELECT league, season, 'missing_lineups', match_id
FROM (FROM ids EXCEPT SELECT league, season, match_id FROM stored_lineups)
UNION ALL
SELECT league, season, 'ghost_stats', match_id FROM (FROM stats EXCEPT FROM ids)
