SELECT league, season, team,
       row_number() OVER (PARTITION BY league, season, team ORDER BY src_order)::INT AS place,
       game, player, position
FROM lineup_feed
WHERE team IS NOT NULL AND position IS DISTINCT FROM 'Substitute'
QUALIFY place <= 11
