-- uses: sides
WITH chances AS (
    SELECT *, xg_for::DOUBLE AS own_mean, xg_against::DOUBLE AS other_mean,
           [exp(-own_mean) * pow(own_mean, k) / gamma(k + 1) FOR k IN range(60)] AS own,
           [exp(-other_mean) * pow(other_mean, k) / gamma(k + 1) FOR k IN range(60)] AS other
    FROM sides
    WHERE gf IS NOT NULL AND ga IS NOT NULL AND xg_for >= 0 AND xg_against >= 0
)
SELECT league, season, team, count(*) AS played, sum(points)::BIGINT AS points,
       sum(list_sum([own[k] * (3 * list_sum(other[1:k]) - 2 * other[k]) FOR k IN range(1, 61)]))
           AS expected_points,
       sum(xg_for)::DOUBLE AS xg_for, sum(xg_against)::DOUBLE AS xg_against
FROM chances
GROUP BY ALL
