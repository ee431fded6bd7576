-- uses: stored_rows
SELECT * FROM stored_rows
WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT id FROM stored_matches)
