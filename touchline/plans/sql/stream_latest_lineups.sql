SELECT league, season, game, team, player, src_order, position, fouls_committed,
       count(*) OVER listed AS deliveries
FROM lineup_feed
WHERE game IS NOT NULL AND team IS NOT NULL AND player IS NOT NULL
WINDOW listed AS (PARTITION BY league, season, game, team, player)
QUALIFY row_number() OVER (listed ORDER BY fetched_at DESC, src_order DESC) = 1
