WITH games AS (
    SELECT * FROM (
        SELECT 'dump' AS copy, * EXCLUDE (src_order) FROM dump_matches
        UNION ALL
        SELECT 'stored', * FROM stored_matches
    )
    WHERE list_count([league, season, date::VARCHAR, home_team, away_team]) = 5
), children AS (
    SELECT copy, table_name, match_id,
           [UNPACK(COLUMNS(* EXCLUDE (copy, src_order, id, match_id))::VARCHAR)] AS content
    FROM (
        SELECT 'dump' AS copy, 'player_stats' AS table_name, * FROM dump_player_stats
        UNION ALL BY NAME
        SELECT 'dump' AS copy, 'lineups' AS table_name, * FROM dump_lineups
        UNION ALL BY NAME
        SELECT 'stored' AS copy, 'player_stats' AS table_name, * FROM stored_player_stats
        UNION ALL BY NAME
        SELECT 'stored' AS copy, 'lineups' AS table_name, * FROM stored_lineups
    )
), links AS (
    SELECT DISTINCT copy, id AS match_id, league, season, date, home_team, away_team FROM games
), tallies AS (
    SELECT league, season, date, home_team, away_team, table_name, content,
           count(*) FILTER (copy = 'dump') AS in_dump,
           count(*) FILTER (copy = 'stored') AS in_stored
    FROM (
        SELECT *, 'matches' AS table_name,
               [home_score::VARCHAR, away_score::VARCHAR, home_xg::VARCHAR, away_xg::VARCHAR]
                   AS content
        FROM games
        UNION ALL BY NAME
        SELECT * FROM children JOIN links USING (copy, match_id)
    )
    GROUP BY ALL
)
SELECT league, season, date, home_team, away_team, table_name,
       sum(least(in_dump, in_stored))::BIGINT AS shared,
       sum(greatest(in_dump - in_stored, 0))::BIGINT AS only_dump,
       sum(greatest(in_stored - in_dump, 0))::BIGINT AS only_stored
FROM tallies
GROUP BY ALL
