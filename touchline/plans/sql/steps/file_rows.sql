-- uses: file_layouts
WITH cells AS (
    SELECT file_id, line_no, game_id, target, nullif(fields[place], '') AS cell,
           CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
    FROM file_lines JOIN file_layouts USING (file_id)
    WHERE line_no > 1 AND line <> '' AND len(fields) = len(header)
)
SELECT file_id, line_no, game_id, t['team'] AS team, t['player_name'] AS player_name,
       n['minutes'] AS minutes, n['goals'] AS goals, n['assists'] AS assists, n['shots'] AS shots,
       x['xg'] AS xg, x['xa'] AS xa, x['xg_chain'] AS xg_chain, x['xg_buildup'] AS xg_buildup,
       n['key_passes'] AS key_passes, n['yellow_card'] AS yellow_card, n['red_card'] AS red_card
FROM (
    SELECT file_id, line_no, game_id,
           map_from_entries(list((target, cell))) AS t,
           map_from_entries(list((target, number))) AS x,
           map_from_entries(list((target, coalesce(try_cast(trunc(number) AS INTEGER), 0)))) AS n
    FROM cells GROUP BY ALL
)
