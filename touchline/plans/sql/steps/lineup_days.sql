-- uses: receivers
SELECT DISTINCT r.*, coalesce(o.lineup_date, r.date) AS lineup_date,
       o.lineup_date IS NOT NULL AS overridden
FROM receivers r
LEFT JOIN date_overrides o
  ON o.league = r.league AND o.home_team = r.home_key AND o.away_team = r.away_key
 AND o.game_month = strftime(r.date, '%Y-%m')
