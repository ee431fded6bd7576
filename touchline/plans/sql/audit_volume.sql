-- uses: counted_matches
SELECT league, season, count(id) AS total_matches,
       count(*) FILTER (player_rows > 0) AS matches_with_stats,
       count(*) FILTER (lineup_rows > 0) AS matches_with_lineups,
       CASE total_matches WHEN 380 THEN 'PASS' WHEN 0 THEN 'FAIL' ELSE 'WARN' END AS volume_status,
       if(matches_with_stats = total_matches, 'PASS', 'FAIL') AS stats_status,
       if(matches_with_lineups = total_matches, 'PASS', 'FAIL') AS lineups_status
FROM (SELECT * FROM counted_matches UNION ALL BY NAME SELECT league, season FROM audit_targets)
GROUP BY league, season
