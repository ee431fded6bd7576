-- uses: counted_matches
SELECT id, league, season, date, home_team, away_team,
       row_number() OVER (PARTITION BY league, season ORDER BY date, id)::INT AS place
FROM counted_matches
WHERE lineup_rows = 0
