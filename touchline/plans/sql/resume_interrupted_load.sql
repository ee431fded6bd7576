-- uses: stored_figures, keyed_matches, new_matches, child_figures
WITH stored_receivers AS (
    SELECT league, season, date, home_key, away_key, max(id) AS receiver
    FROM keyed_matches
    ANTI JOIN new_matches USING (league, season, date, home_key, away_key)
    GROUP BY ALL
)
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
    LEFT JOIN stored_receivers USING (league, season, date, home_key, away_key)
    WHERE CASE WHEN player_rows = 1
               THEN NOT EXISTS (SELECT 1 FROM stored_player_stats WHERE match_id = receiver)
               ELSE NOT EXISTS (SELECT 1 FROM stored_lineups WHERE match_id = receiver) END
)
GROUP BY league, season
