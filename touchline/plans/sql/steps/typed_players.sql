SELECT src_order, league, season, game_id, team_title AS team, player AS player_name,
       n[1] AS minutes, n[2] AS goals, n[3] AS assists, n[4] AS shots,
       x[1] AS xg, x[2] AS xa, x[3] AS xg_chain, x[4] AS xg_buildup,
       n[5] AS key_passes, n[6] AS yellow_card, n[7] AS red_card
FROM (
    SELECT *,
           [coalesce(CASE WHEN regexp_full_match(v, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                          THEN try_cast(trunc(try_cast(v AS DOUBLE)) AS INTEGER) END, 0)
            FOR v IN [time, goals, assists, shots, kp, yellow_cards, red_cards]] AS n,
           [CASE WHEN isfinite(v) THEN v END FOR v IN [xg, xa, xgchain, xgbuildup]] AS x
    FROM player_feed
)
