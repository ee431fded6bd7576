-- uses: stored_figures, new_matches, child_figures
WITH states AS (
    SELECT unnest([1, 2]) AS request_no, * FROM stored_figures
    UNION ALL BY NAME
    SELECT 2 AS request_no, league, season, 1 AS matches FROM new_matches WHERE season = '2024'
    UNION ALL BY NAME
    SELECT 3 AS request_no, league, season, 1 AS matches
    FROM feed_matches WHERE season IN ('2022', '2023')
    UNION ALL BY NAME
    SELECT CASE WHEN season = '2024' THEN 2 ELSE 3 END AS request_no, *
    FROM child_figures WHERE season IN ('2022', '2023', '2024')
)
SELECT request_no, league, season, request_no = 3 AS was_reset, count(matches) AS matches,
       count(player_rows) AS player_rows, count(lineup_rows) AS lineup_rows
FROM states
GROUP BY request_no, league, season
