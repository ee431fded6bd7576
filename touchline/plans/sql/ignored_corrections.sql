SELECT m.id AS match_id, league, season, src_order, home_score AS stored_home,
       away_score AS stored_away, home_goals AS feed_home, away_goals AS feed_away
FROM stored_matches m
JOIN match_feed f USING (league, season, home_team, away_team)
WHERE f.date::DATE = m.date AND home_goals IS NOT NULL AND away_goals IS NOT NULL
QUALIFY src_order = max(src_order) OVER (PARTITION BY m.id)
    AND (home_score IS DISTINCT FROM home_goals OR away_score IS DISTINCT FROM away_goals)
