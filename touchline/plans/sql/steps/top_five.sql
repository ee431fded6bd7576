-- uses: standings
SELECT league, season,
       row_number() OVER (
           PARTITION BY league, season ORDER BY points DESC, gd DESC NULLS FIRST, team
       )::INT AS place,
       team, points, gf, ga, gd
FROM standings
QUALIFY place <= 5
