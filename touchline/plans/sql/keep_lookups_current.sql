-- uses: keyed_matches, new_matches, loaded_players
WITH doomed AS (
    SELECT id AS match_id, 1 AS last_step
    FROM stored_matches WHERE home_score IS NULL OR away_score IS NULL
), stored_receivers AS (
    SELECT league, season, date, home_key, away_key, max(id) AS match_id
    FROM keyed_matches
    ANTI JOIN new_matches USING (league, season, date, home_key, away_key)
    GROUP BY ALL
), all_matches AS (
    SELECT 0 AS first_step, id AS match_id, season, date, home_score, away_score,
           home_xg::DOUBLE AS home_xg, away_xg::DOUBLE AS away_xg
    FROM stored_matches
    UNION ALL
    SELECT 1, NULL, season, date, home_score, away_score, home_xg, away_xg FROM new_matches
), found AS (
    SELECT first_step, match_id, unnest(['season', 'date']) AS lookup,
           unnest([season, date::VARCHAR]) AS lookup_value,
           coalesce(home_score, 0)::BIGINT + coalesce(away_score, 0) AS goals,
           coalesce(home_xg, 0) + coalesce(away_xg, 0) AS xg
    FROM all_matches
    UNION ALL
    SELECT 0, match_id, 'player_name', player_name, goals, xg::DOUBLE FROM stored_player_stats
    UNION ALL
    SELECT 1, match_id, 'player_name', player_name, goals, xg
    FROM loaded_players LEFT JOIN stored_receivers USING (league, season, date, home_key, away_key)
), by_step AS (
    SELECT *, unnest(generate_series(first_step, coalesce(last_step, 2)))::INTEGER AS step_no
    FROM found LEFT JOIN doomed USING (match_id)
)
SELECT step_no, lookup, lookup_value, count(*) AS row_count,
       coalesce(sum(goals), 0)::BIGINT AS goals, coalesce(sum(xg), 0) AS xg
FROM by_step
GROUP BY ALL
