-- uses: typed_players
SELECT league, player_name, team, count(*) AS feed_rows, sum(minutes)::BIGINT AS minutes,
       sum(goals)::BIGINT AS goals, coalesce(sum(xg), 0) AS xg,
       coalesce(sum(xg_buildup), 0) AS xg_buildup
FROM typed_players
WHERE team IS NOT NULL AND player_name IS NOT NULL
GROUP BY ALL
