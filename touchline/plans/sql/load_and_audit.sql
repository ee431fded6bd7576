-- uses: loaded_players, loaded_lineups
SELECT league, season, count(*) AS matches,
       count(*) FILTER (has_stats IS NULL) AS without_stats,
       count(*) FILTER (has_lineups IS NULL) AS without_lineups,
       without_stats + without_lineups = 0
           AND list_has_any(list(home_team), list(away_team)) AS passed,
       CASE WHEN passed THEN count(*) + sum(has_stats) + sum(has_lineups) ELSE 0 END::BIGINT
           AS published_rows
FROM feed_matches
LEFT JOIN (
    SELECT league, season, date, home_team, away_team, count(*) AS has_stats
    FROM loaded_players GROUP BY ALL
) USING (league, season, date, home_team, away_team)
LEFT JOIN (
    SELECT league, season, date, home_team, away_team, count(*) AS has_lineups
    FROM loaded_lineups GROUP BY ALL
) USING (league, season, date, home_team, away_team)
GROUP BY league, season
