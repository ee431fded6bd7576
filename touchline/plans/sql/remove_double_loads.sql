WITH copies AS (
    SELECT 'player_stats' AS table_name, * EXCLUDE (id), count(*) AS n
    FROM stored_player_stats GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'lineups' AS table_name, * EXCLUDE (id), count(*) AS n FROM stored_lineups GROUP BY ALL
)
SELECT table_name, league, season,
       coalesce(sum(n - 1) FILTER (match_id IS NOT NULL), 0)::BIGINT AS rows_removed,
       count(DISTINCT match_id) FILTER (n > 1) AS matches_affected,
       sum(CASE WHEN match_id IS NULL THEN n ELSE 1 END)::BIGINT AS rows_left
FROM copies
GROUP BY ALL
