-- uses: unlinked_lineups
WITH spelling_days AS (
    SELECT DISTINCT league, season, spelling, game_date AS date
    FROM unlinked_lineups WHERE reason = 'unknown_team'
), gaps AS (
    SELECT DISTINCT league, season, date, team
    FROM (SELECT *, unnest([home_key, away_key]) AS team FROM receivers)
    ANTI JOIN loaded_lineups USING (league, season, date, home_team, away_team, team)
), best AS (
    SELECT league, season, spelling, team AS suggestion, count(*) AS shared
    FROM spelling_days JOIN gaps USING (league, season, date)
    GROUP BY league, season, spelling, team
    QUALIFY row_number() OVER (PARTITION BY league, season, spelling ORDER BY shared DESC, team) = 1
)
SELECT league, season, spelling, suggestion, count(*) AS days, coalesce(shared, 0) AS shared_days
FROM spelling_days LEFT JOIN best USING (league, season, spelling)
GROUP BY ALL
