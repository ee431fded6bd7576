-- uses: link_players
WITH appearances AS (
    SELECT * FROM (
        SELECT p.* REPLACE (coalesce(canonical, team) AS team), player_name AS stats_name
        FROM stored_player_stats p LEFT JOIN team_aliases ON spelling = team
    )
    WHERE match_id IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY league, season, team, player_name, match_id)
), sheets AS (
    SELECT league, season, team, player_name AS lineup_name, count(*) FILTER (is_starter) AS starts,
           sum(fouls_committed) AS fouls, sum(saves) AS saves
    FROM (
        SELECT * FROM stored_lineups WHERE match_id IS NOT NULL
        QUALIFY id = min(id) OVER (PARTITION BY league, season, team, player_name, match_id)
    )
    GROUP BY ALL
)
SELECT league, season, team, stats_name AS player_name, count(id) AS appearances,
       coalesce(sum(minutes), 0)::BIGINT AS minutes, coalesce(sum(goals), 0)::BIGINT AS goals,
       coalesce(sum(xg), 0)::DOUBLE AS xg, coalesce(sum(xa), 0)::DOUBLE AS xa,
       coalesce(sum(xg_buildup), 0)::DOUBLE AS xg_buildup,
       if(sum(minutes) > 0, 90 * coalesce(sum(xg), 0)::DOUBLE / sum(minutes), NULL) AS xg_per_90,
       if(lineup_name IS NULL, NULL, coalesce(any_value(starts), 0))::BIGINT AS starts,
       if(lineup_name IS NULL, NULL, coalesce(any_value(fouls), 0))::BIGINT AS fouls_committed,
       if(lineup_name IS NULL, NULL, coalesce(any_value(saves), 0))::BIGINT AS saves
FROM link_players
LEFT JOIN appearances USING (league, season, team, stats_name)
LEFT JOIN sheets USING (league, season, team, lineup_name)
GROUP BY league, season, team, stats_name, lineup_name
