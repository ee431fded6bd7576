-- uses: loaded_lineups
SELECT league, season, date, home_team, away_team, lineup_date, count(src_order) AS lineup_rows
FROM lineup_days
LEFT JOIN loaded_lineups USING (league, season, date, home_team, away_team, lineup_date)
WHERE overridden
GROUP BY ALL
