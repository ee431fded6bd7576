SELECT m.*, coalesce(h.canonical, home_team) AS home_key,
       coalesce(a.canonical, away_team) AS away_key
FROM stored_matches m
LEFT JOIN team_aliases h ON h.spelling = home_team
LEFT JOIN team_aliases a ON a.spelling = away_team
