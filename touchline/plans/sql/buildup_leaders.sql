WITH sums AS (
    SELECT league, player_name, team, sum(minutes)::BIGINT AS minutes_played,
           round(sum(xg_buildup), 2)::DOUBLE AS total_buildup
    FROM stored_player_stats GROUP BY ALL
)
SELECT league,
       row_number() OVER (
           PARTITION BY league ORDER BY total_buildup DESC NULLS FIRST, player_name, team
       )::INT AS place,
       * EXCLUDE (league)
FROM sums
WHERE minutes_played > 900
QUALIFY place <= 10
