-- uses: matches_without_stats
WITH examples AS (
    SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY id) AS number,
           count(*) OVER (PARTITION BY league, season) AS total
    FROM matches_without_stats
    QUALIFY number <= 5
)
SELECT league, season, coalesce(number, 0)::INT AS example_no,
       if(total IS NULL, 'PASS', 'FAIL') AS status, coalesce(total, 0) AS orphans,
       id AS match_id, date, home_team, away_team
FROM (SELECT DISTINCT league, season FROM stored_matches)
LEFT JOIN examples USING (league, season)
