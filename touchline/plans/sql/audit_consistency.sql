-- uses: stored_rows, inconsistent_match_ids
SELECT league, season,
       count(DISTINCT match_id) FILTER (table_name = 'matches') AS match_ids,
       count(DISTINCT match_id) FILTER (table_name = 'player_stats') AS stats_ids,
       count(DISTINCT match_id) FILTER (table_name = 'lineups') AS lineup_ids,
       count(*) FILTER (check_name = 'missing_stats') AS missing_stats,
       count(*) FILTER (check_name = 'missing_lineups') AS missing_lineups,
       count(*) FILTER (check_name = 'ghost_stats') AS ghost_stats,
       if(missing_stats = 0, 'PASS', 'FAIL') AS stats_status,
       if(missing_lineups = 0, 'PASS', 'FAIL') AS lineups_status,
       if(ghost_stats = 0, 'PASS', 'CRITICAL') AS ghost_status
FROM (FROM stored_rows UNION ALL BY NAME FROM inconsistent_match_ids)
GROUP BY league, season
