WITH counted AS (
    SELECT * FROM match_feed
    WHERE COLUMNS('^(game_id|.*_team|.*_goals)$') IS NOT NULL
    QUALIFY src_order = min(src_order) OVER (PARTITION BY league, season, game_id)
)
SELECT league, season, team, count(*) AS played,
       (3 * count_if(own > other) + count_if(own = other))::BIGINT AS points,
       sum(own)::BIGINT AS gf, sum(other)::BIGINT AS ga, sum(own - other)::BIGINT AS gd
FROM (
    SELECT league, season, unnest([home_team, away_team]) AS team,
           unnest([home_goals, away_goals]) AS own, unnest([away_goals, home_goals]) AS other
    FROM counted
)
GROUP BY ALL
