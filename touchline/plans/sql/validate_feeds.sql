-- uses: games
WITH verdicts AS (
    SELECT league, season, game_id, true AS found,
           CASE WHEN length(season) > 10 THEN 'season_too_long'
                WHEN date IS NULL THEN 'no_date'
                WHEN home_team IS NULL OR away_team IS NULL THEN 'no_team'
                WHEN home_goals IS NULL OR away_goals IS NULL THEN 'no_score' END AS fault
    FROM games
)
SELECT * FROM (
    SELECT 'match_feed' AS feed, src_order, league, season,
           CASE WHEN found THEN fault ELSE 'no_game_id' END AS reason
    FROM match_feed LEFT JOIN verdicts USING (league, season, game_id)
    UNION ALL
    SELECT 'player_feed', src_order, league, season,
           CASE WHEN found IS NULL THEN 'unknown_game' WHEN fault IS NOT NULL THEN 'rejected_game'
                WHEN team_title IS NULL THEN 'no_team' WHEN player IS NULL THEN 'no_player' END
    FROM player_feed LEFT JOIN verdicts USING (league, season, game_id)
    UNION ALL
    SELECT 'lineup_feed', src_order, league, season,
           CASE WHEN team IS NULL THEN 'no_team' WHEN player IS NULL THEN 'no_player' END
    FROM lineup_feed
)
WHERE reason IS NOT NULL
