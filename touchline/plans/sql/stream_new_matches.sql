SELECT * FROM (
    SELECT league, season, date::DATE AS date, home_team, away_team, home_goals AS home_score,
           away_goals AS away_score, src_order
    FROM match_feed
    WHERE COLUMNS('^(game_id|date|.*_team|.*_goals)$') IS NOT NULL AND length(season) <= 10
)
ANTI JOIN stored_matches USING (league, season, date, home_team, away_team)
QUALIFY src_order = min(src_order) OVER (PARTITION BY league, season, date, home_team, away_team)
