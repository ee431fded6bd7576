-- uses: sides
WITH counts AS (
    SELECT match_id, team,
           count(*) FILTER (position LIKE '%Back' OR position LIKE '%Defender') AS d,
           count(*) FILTER (position LIKE '%Midfielder') AS m,
           count(*) FILTER (position LIKE '%Forward') AS f
    FROM (SELECT DISTINCT match_id, team, player_name, position
          FROM stored_lineups WHERE is_starter)
    GROUP BY ALL
), formed AS (
    SELECT s.*, concat_ws('-', d, m, f) AS formation
    FROM sides s
    LEFT JOIN team_aliases ON spelling = s.team
    JOIN counts c ON c.match_id = s.id AND c.team = coalesce(canonical, s.team)
    WHERE d + m + f = 10 AND gf IS NOT NULL AND ga IS NOT NULL
)
SELECT a.league, a.formation, b.formation AS opponent_formation, count(*) AS games,
       count(*) FILTER (a.points = 3) AS wins, count(*) FILTER (a.points = 1) AS draws,
       count(*) FILTER (a.points = 0) AS losses, avg(a.xg_for) AS mean_xg
FROM formed a JOIN formed b ON a.id = b.id AND a.venue <> b.venue
GROUP BY ALL
