-- uses: unlinked_lineups
SELECT league, season, date, home_key AS home_team, away_key AS away_team,
       game_date AS lineup_date, count(*) AS lineup_rows
FROM (SELECT * FROM receivers
      ANTI JOIN loaded_lineups USING (league, season, date, home_team, away_team))
JOIN unlinked_lineups USING (league, season)
WHERE abs(game_date - date) = 1 AND team IN (home_key, away_key)
GROUP BY league, season, date, home_key, away_key, game_date
HAVING bool_or(team = home_key) AND bool_or(team = away_key)
