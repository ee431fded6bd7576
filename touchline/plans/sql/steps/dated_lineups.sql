SELECT l.*, coalesce(canonical, team) AS team_key,
       CASE WHEN strftime(try_cast(split_part(game, ' ', 1) AS DATE), '%Y-%m-%d')
                 = split_part(game, ' ', 1)
            THEN try_cast(split_part(game, ' ', 1) AS DATE) END AS game_date
FROM lineup_feed l
LEFT JOIN team_aliases ON spelling = team
