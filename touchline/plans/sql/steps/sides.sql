SELECT *, CASE sign(gf::BIGINT - ga) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END AS points
FROM (
    SELECT id, league, season, date, 'home' AS venue, home_team AS team, home_score AS gf,
           away_score AS ga, home_xg AS xg_for, away_xg AS xg_against
    FROM stored_matches
    UNION ALL
    SELECT id, league, season, date, 'away', away_team, away_score, home_score, away_xg, home_xg
    FROM stored_matches
)
