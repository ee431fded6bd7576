WITH sums AS (
    SELECT league, player_name, team, sum(goals)::BIGINT AS goals, sum(xg) AS expected
    FROM stored_player_stats GROUP BY ALL
)
SELECT league,
       row_number() OVER (
           PARTITION BY league ORDER BY round(goals - expected, 2) NULLS LAST, player_name, team
       )::INT AS place,
       player_name, team, goals, round(expected, 2)::DOUBLE AS total_xg,
       round(goals - expected, 2)::DOUBLE AS performance_vs_xg
FROM sums
WHERE expected > 5
QUALIFY place <= 10
