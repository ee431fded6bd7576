-- uses: sides
SELECT *, gf - ga AS gd
FROM (
    SELECT league, season, team, sum(points)::BIGINT AS points,
           (sum(gf) FILTER (venue = 'home') + sum(gf) FILTER (venue = 'away'))::BIGINT AS gf,
           (sum(ga) FILTER (venue = 'home') + sum(ga) FILTER (venue = 'away'))::BIGINT AS ga
    FROM sides
    GROUP BY league, season, team
    HAVING count(DISTINCT venue) = 2
)
