WITH children AS (
    SELECT 'player_stats' AS table_name, * FROM dump_player_stats
    UNION ALL BY NAME
    SELECT 'lineups' AS table_name, * FROM dump_lineups
), ruled AS (
    SELECT 'matches' AS table_name, src_order, id,
           [league, season, date::VARCHAR, home_team, away_team] AS natural_key,
           CASE WHEN id IS NULL OR list_count(natural_key) < 5 THEN 'required'
                WHEN length(season) > 10 THEN 'length' END AS broken
    FROM dump_matches
    UNION ALL BY NAME
    SELECT table_name, src_order, id, match_id,
           CASE WHEN id IS NULL OR list_count([league, season, team, player_name]) < 4
                THEN 'required'
                WHEN length(season) > 10 THEN 'length' END AS broken
    FROM children
), by_id AS (
    SELECT *, coalesce(broken, CASE
        WHEN src_order > min(src_order) OVER (PARTITION BY table_name, broken, id)
        THEN 'repeated_id' END) AS refused
    FROM ruled
), parents AS (
    SELECT id AS old_id, first(id) OVER (PARTITION BY natural_key ORDER BY src_order) AS new_id
    FROM by_id WHERE table_name = 'matches' AND refused IS NULL
)
SELECT table_name, src_order, id,
       CASE WHEN refused IS NOT NULL THEN refused
            WHEN table_name = 'matches' AND new_id <> id THEN 'repeated_match'
            WHEN by_id.match_id IS NOT NULL AND new_id IS NULL THEN 'no_match'
            ELSE 'restored' END AS outcome,
       CASE WHEN table_name <> 'matches' AND refused IS NULL THEN new_id END AS match_id
FROM by_id
LEFT JOIN parents ON old_id = CASE WHEN table_name = 'matches' THEN id ELSE by_id.match_id END
