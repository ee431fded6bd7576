SELECT league, season, game_id,
       first(date ORDER BY src_order) FILTER (date IS NOT NULL) AS date,
       first(home_team ORDER BY src_order) FILTER (home_team IS NOT NULL) AS home_team,
       first(away_team ORDER BY src_order) FILTER (away_team IS NOT NULL) AS away_team,
       first(home_goals ORDER BY src_order) FILTER (home_goals IS NOT NULL) AS home_goals,
       first(away_goals ORDER BY src_order) FILTER (away_goals IS NOT NULL) AS away_goals,
       first(home_xg ORDER BY src_order) FILTER (NOT isnan(home_xg)) AS home_xg,
       first(away_xg ORDER BY src_order) FILTER (NOT isnan(away_xg)) AS away_xg,
       count(*) AS feed_rows
FROM match_feed
WHERE game_id IS NOT NULL
GROUP BY league, season, game_id
