-- uses: sides
SELECT match_id, venue, coalesce(a.canonical, s.team) AS team, count(*) AS player_rows,
       (any_value(gf) - sum(goals))::BIGINT AS goal_gap,
       (any_value(xg_for) - sum(xg))::DOUBLE AS xg_gap
FROM sides s
JOIN stored_player_stats p ON p.match_id = s.id
LEFT JOIN team_aliases a ON a.spelling = s.team
LEFT JOIN team_aliases b ON b.spelling = p.team
WHERE coalesce(a.canonical, s.team) = coalesce(b.canonical, p.team)
GROUP BY ALL
