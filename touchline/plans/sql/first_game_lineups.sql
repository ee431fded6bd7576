-- uses: first_games
SELECT l.src_order, league, season, game_id, team, player, position,
       position IS DISTINCT FROM 'Substitute' AS is_starter,
       shots_on_target, fouls_committed, fouls_suffered, saves
FROM lineup_feed l
JOIN first_games USING (league, season)
WHERE split_part(game, ' ', 1) = strftime(date, '%Y-%m-%d') AND team IN (home_team, away_team)
