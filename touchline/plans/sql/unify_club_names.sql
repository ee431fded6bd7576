-- uses: keyed_matches
WITH moves AS (
    SELECT id AS match_id, home_key, away_key,
           max(id) OVER (PARTITION BY league, season, date, home_key, away_key) AS survivor
    FROM keyed_matches
), children AS (
    SELECT match_id, coalesce(canonical, team) AS team, true AS is_player_row
    FROM stored_player_stats LEFT JOIN team_aliases ON spelling = team
    UNION ALL
    SELECT match_id, team, false FROM stored_lineups
), counts AS (
    SELECT survivor AS id, count(*) FILTER (is_player_row) AS player_rows,
           count(*) FILTER (NOT is_player_row) AS lineup_rows
    FROM children JOIN moves USING (match_id)
    WHERE team IN (home_key, away_key)
    GROUP BY survivor
)
SELECT id, league, season, date, home_key AS home_team, away_key AS away_team,
       home_score, away_score, merged,
       coalesce(player_rows, 0) AS player_rows, coalesce(lineup_rows, 0) AS lineup_rows
FROM keyed_matches
JOIN (SELECT survivor AS id, count(*) - 1 AS merged FROM moves GROUP BY survivor) USING (id)
LEFT JOIN counts USING (id)
