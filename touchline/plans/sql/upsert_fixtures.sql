-- uses: valid_snapshots
SELECT fixture_id, src_order, date, home_team, away_team, home_score, away_score, status,
       (SELECT last(CASE WHEN type = 'VARCHAR' THEN value ->> '$' END ORDER BY id)
        FROM json_each(raw_json) WHERE key = 'league') AS league
FROM valid_snapshots
WHERE age = 1
