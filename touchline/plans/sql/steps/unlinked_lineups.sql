-- uses: loaded_lineups
SELECT src_order, league, season, game_date, team_key AS team, player,
       CASE WHEN game_date IS NULL THEN 'bad_label'
            WHEN NOT EXISTS (
                SELECT 1 FROM receivers r
                WHERE r.league = l.league AND r.season = l.season
                  AND l.team_key IN (r.home_key, r.away_key)
            ) THEN 'unknown_team'
            ELSE 'no_game_that_day' END AS reason,
       l.team AS spelling
FROM dated_lineups l
WHERE l.team IS NOT NULL AND player IS NOT NULL
  AND src_order NOT IN (SELECT src_order FROM loaded_lineups)
