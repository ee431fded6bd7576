SELECT league, game, count(*) AS feed_rows
FROM lineup_feed
WHERE game IS NOT NULL
GROUP BY league, game
HAVING 100 * count(*) >= (SELECT count(game) FROM lineup_feed)
