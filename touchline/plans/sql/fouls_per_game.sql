WITH rates AS (
    SELECT league, team, count(DISTINCT match_id) AS games_played,
           sum(fouls_committed)::BIGINT AS total_fouls,
           sign(total_fouls)
               * ((20 * abs(total_fouls) + games_played) // nullif(2 * games_played, 0)) / 10
               AS avg_fouls_per_game
    FROM stored_lineups GROUP BY league, team
)
SELECT *, row_number() OVER (
    PARTITION BY league ORDER BY avg_fouls_per_game DESC NULLS FIRST, team
)::INT AS place
FROM rates
