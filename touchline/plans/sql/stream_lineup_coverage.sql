-- uses: dated_lineups
WITH fixtures AS (
    SELECT league, season, date::DATE AS date, strftime(date, '%Y-%m') AS game_month,
           coalesce(h.canonical, home_team) AS home_team,
           coalesce(a.canonical, away_team) AS away_team
    FROM match_feed
    LEFT JOIN team_aliases h ON h.spelling = home_team
    LEFT JOIN team_aliases a ON a.spelling = away_team
    WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
), allowed AS (
    SELECT DISTINCT league, season, date, home_team, away_team, coalesce(lineup_date, date) AS day
    FROM fixtures LEFT JOIN date_overrides USING (league, home_team, away_team, game_month)
)
SELECT d.league, d.season, date, home_team, away_team,
       count(*) FILTER (team_key = home_team) AS home_rows,
       count(*) FILTER (team_key = away_team) AS away_rows
FROM allowed d
LEFT JOIN dated_lineups l ON l.league = d.league AND l.season = d.season AND l.game_date = d.day
GROUP BY ALL
