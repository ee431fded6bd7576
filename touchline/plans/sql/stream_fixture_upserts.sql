-- uses: valid_snapshots
SELECT fixture_id, src_order, status,
       lead(status) OVER (PARTITION BY fixture_id ORDER BY age) AS previous_status,
       home_score, away_score, count(*) OVER (PARTITION BY fixture_id) AS snapshots
FROM valid_snapshots
QUALIFY age = 1
