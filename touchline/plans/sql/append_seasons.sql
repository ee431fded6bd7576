-- uses: stored_figures, new_matches, child_figures
SELECT league, season, count(matches) AS matches, coalesce(sum(goals), 0)::BIGINT AS goals,
       count(player_rows) AS player_rows, coalesce(sum(minutes), 0)::BIGINT AS minutes,
       coalesce(sum(xg), 0) AS xg, count(lineup_rows) AS lineup_rows,
       coalesce(sum(starters), 0)::BIGINT AS starters, coalesce(sum(fouls), 0)::BIGINT AS fouls
FROM (
    SELECT * FROM stored_figures
    UNION ALL BY NAME
    SELECT league, season, 1 AS matches, home_score + away_score AS goals FROM new_matches
    UNION ALL BY NAME
    SELECT * FROM child_figures
)
GROUP BY league, season
