-- uses: receivers
WITH records AS (
    SELECT league, season, team, count(*) AS played,
           (3 * count_if(own > other) + count_if(own = other))::BIGINT AS points,
           sum(own)::BIGINT AS gf, sum(other)::BIGINT AS ga, sum(own - other)::BIGINT AS gd
    FROM (
        SELECT league, season, unnest([true, false]) AS at_home,
               unnest([home_key, away_key]) AS team,
               unnest([home_score, away_score]) AS own, unnest([away_score, home_score]) AS other
        FROM receivers
    )
    GROUP BY league, season, team
    HAVING count(DISTINCT at_home) = 2
)
SELECT *, row_number() OVER (
    PARTITION BY league, season ORDER BY points DESC, gd DESC, team
)::INT AS place
FROM records
