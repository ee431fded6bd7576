-- uses: suggest_team_aliases, suggest_date_overrides
WITH all_days AS (
    SELECT league, season, date, home_key, away_key, lineup_date FROM lineup_days
    UNION
    SELECT league, season, date, home_team, away_team, lineup_date FROM suggest_date_overrides
), replayed AS (
    SELECT league, season, game_date AS lineup_date, coalesce(suggestion, team) AS team
    FROM unlinked_lineups
    LEFT JOIN (FROM suggest_team_aliases WHERE 2 * shared_days > days)
    USING (league, season, spelling)
), linked AS (
    SELECT league, season, date, home_key, away_key, team, false AS added FROM loaded_lineups
    UNION ALL
    SELECT league, season, date, home_key, away_key, team, true
    FROM replayed JOIN all_days USING (league, season, lineup_date)
    WHERE team IN (home_key, away_key)
)
SELECT league, season, date, home_team, away_team,
       count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(*) FILTER (team = home_key) > 0 AND count(*) FILTER (team = away_key) > 0 AS covered
FROM receivers LEFT JOIN linked USING (league, season, date, home_key, away_key)
GROUP BY league, season, date, home_team, away_team
