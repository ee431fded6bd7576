-- uses: sides
WITH results AS (
    SELECT *, strftime(date, '%Y-%m') AS played_in
    FROM sides WHERE gf IS NOT NULL AND ga IS NOT NULL
), running AS (
    SELECT league, season, month, team, count(*) AS played, sum(points)::BIGINT AS points,
           sum(gf - ga)::BIGINT AS gd
    FROM results
    JOIN (SELECT DISTINCT league, season, played_in AS month FROM results) USING (league, season)
    WHERE played_in <= month
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY league, season, month ORDER BY points DESC, gd DESC, team
)::INT AS place
FROM running
