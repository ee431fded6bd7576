-- uses: dated_lineups
SELECT src_order, league, season, game, game_date, team, player, position,
       position IS DISTINCT FROM 'Substitute' AS is_starter,
       n[1] AS shots_on_target, n[2] AS fouls_committed, n[3] AS fouls_suffered,
       n[4] AS offsides, n[5] AS saves, n[6] AS goals_conceded, team_key
FROM (
    SELECT *,
           [coalesce(CASE WHEN regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                          THEN try_cast(trunc(try_cast(v AS DOUBLE)) AS INTEGER) END, 0)
            FOR v IN [shots_on_target, fouls_committed, fouls_suffered, offsides, saves,
                      goals_conceded]] AS n
    FROM dated_lineups
)
