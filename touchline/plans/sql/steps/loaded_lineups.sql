-- uses: typed_lineups, lineup_days
SELECT src_order, l.league, l.season, date, home_team, away_team, team_key AS team,
       player AS player_name, position, is_starter, shots_on_target, fouls_committed,
       fouls_suffered, offsides, saves, goals_conceded, home_key, away_key, lineup_date
FROM typed_lineups l
JOIN lineup_days d
  ON d.league = l.league AND d.season = l.season AND d.lineup_date = l.game_date
 AND l.team_key IN (d.home_key, d.away_key)
WHERE player IS NOT NULL
