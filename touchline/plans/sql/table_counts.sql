-- uses: stored_rows
SELECT league, count(*) FILTER (table_name = 'matches') AS match_count,
       count(*) FILTER (table_name = 'player_stats') AS player_stat_count,
       count(*) FILTER (table_name = 'lineups') AS lineup_count
FROM stored_rows
GROUP BY league
