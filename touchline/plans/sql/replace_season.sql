-- uses: child_figures
WITH leaving AS (SELECT id AS match_id FROM stored_matches WHERE season = '2023')
SELECT league, season, count(matches) AS matches, coalesce(sum(goals), 0)::BIGINT AS goals,
       count(player_rows) AS player_rows, coalesce(sum(minutes), 0)::BIGINT AS minutes,
       coalesce(sum(xg), 0) AS xg, count(lineup_rows) AS lineup_rows,
       coalesce(sum(starters), 0)::BIGINT AS starters, coalesce(sum(fouls), 0)::BIGINT AS fouls
FROM (
    SELECT league, season, 1 AS matches, coalesce(home_score, 0) + coalesce(away_score, 0) AS goals
    FROM stored_matches WHERE season <> '2023'
    UNION ALL BY NAME
    SELECT league, season, 1 AS player_rows, minutes, xg::DOUBLE AS xg
    FROM stored_player_stats ANTI JOIN leaving USING (match_id) WHERE season <> '2023'
    UNION ALL BY NAME
    SELECT league, season, 1 AS lineup_rows, is_starter::INTEGER AS starters,
           fouls_committed AS fouls
    FROM stored_lineups ANTI JOIN leaving USING (match_id) WHERE season <> '2023'
    UNION ALL BY NAME
    SELECT league, season, 1 AS matches, home_score + away_score AS goals
    FROM feed_matches WHERE season = '2023'
    UNION ALL BY NAME
    SELECT * FROM child_figures WHERE season = '2023'
)
GROUP BY league, season
