-- uses: top_five
SELECT league, season, s.team AS leader, s.points, s.gd, t.team IS NOT NULL AS has_target,
       CASE WHEN s.team IS NULL THEN 'FAIL'
            WHEN t.team <> s.team OR t.points <> s.points THEN 'WARN' ELSE 'PASS' END AS status
FROM (SELECT league, season FROM stored_matches UNION SELECT league, season FROM audit_targets)
LEFT JOIN (SELECT * FROM top_five WHERE place = 1) s USING (league, season)
LEFT JOIN audit_targets t USING (league, season)
