-- uses: sides
WITH latest AS (
    SELECT s.id AS match_id, s.venue, s.team, s.date - h.date AS days_ago, h.points,
           h.gf - h.ga AS margin, h.xg_for, h.xg_against
    FROM sides s
    LEFT JOIN sides h
      ON h.league = s.league AND h.team = s.team AND h.date < s.date
     AND h.gf IS NOT NULL AND h.ga IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.id, s.venue ORDER BY h.date DESC, h.id DESC, h.venue DESC
    ) <= 5
)
SELECT match_id, venue, team, count(days_ago) AS games, coalesce(sum(points), 0)::BIGINT AS points,
       coalesce(sum(margin), 0)::BIGINT AS gd, avg(xg_for) AS xg_for, avg(xg_against) AS xg_against,
       min(days_ago)::INT AS rest_days
FROM latest
GROUP BY ALL
