-- uses: sides
SELECT league, season, team, venue, count(*) AS played, sum(points)::BIGINT AS points,
       sum(gf)::BIGINT AS gf, sum(ga)::BIGINT AS ga
FROM sides
GROUP BY ALL
