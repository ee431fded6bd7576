-- uses: audit_volume, audit_consistency, audit_champion
SELECT league, season, coalesce(volume_status, 'FAIL') AS volume,
       if('FAIL' IN (v.stats_status, v.lineups_status), 'FAIL', 'PASS') AS coverage,
       if(match_ids > 0 AND ghost_stats = 0, 'PASS', 'FAIL') AS ghosts,
       coalesce(status, 'FAIL') AS champion,
       'FAIL' NOT IN (volume, coverage, ghosts, champion) AS passed
FROM (SELECT league, season FROM stored_rows UNION SELECT league, season FROM audit_targets)
LEFT JOIN audit_volume v USING (league, season)
LEFT JOIN audit_consistency USING (league, season)
LEFT JOIN audit_champion USING (league, season)
