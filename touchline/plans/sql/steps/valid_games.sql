-- uses: games
SELECT league, season, game_id, date::DATE AS date, home_team, away_team,
       home_goals AS home_score, away_goals AS away_score,
       CASE WHEN isfinite(home_xg) THEN home_xg END AS home_xg,
       CASE WHEN isfinite(away_xg) THEN away_xg END AS away_xg,
       coalesce(h.canonical, home_team) AS home_key,
       coalesce(a.canonical, away_team) AS away_key
FROM games
LEFT JOIN team_aliases h ON h.spelling = home_team
LEFT JOIN team_aliases a ON a.spelling = away_team
WHERE length(season) <= 10 AND date IS NOT NULL
  AND home_team IS NOT NULL AND away_team IS NOT NULL
  AND home_goals IS NOT NULL AND away_goals IS NOT NULL
