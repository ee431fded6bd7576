-- uses: top_five
SELECT league, season, team, t.points AS expected_points, place, s.points,
       CASE WHEN place IS NULL THEN 'FAIL' WHEN s.points = t.points THEN 'PASS' ELSE 'WARN' END
           AS status
FROM audit_targets t
LEFT JOIN top_five s USING (league, season, team)
