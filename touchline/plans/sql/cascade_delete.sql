-- uses: stored_rows
SELECT table_name, r.league, r.season, count(m.id) AS rows_deleted,
       count(*) - count(m.id) AS rows_left
FROM stored_rows r
LEFT JOIN stored_matches m ON m.id = r.match_id AND (home_score IS NULL OR away_score IS NULL)
GROUP BY ALL
