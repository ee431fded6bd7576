-- uses: stored_rows
SELECT table_name AS source, league, season, match_id, count(*) AS occurrences
FROM stored_rows
WHERE match_id IS NOT NULL
GROUP BY ALL
