SELECT *,
       row_number() OVER (PARTITION BY fixture_id ORDER BY updated_at DESC, src_order DESC) AS age
FROM (SELECT DISTINCT * FROM fixture_feed)
WHERE fixture_id IS NOT NULL AND date IS NOT NULL
  AND coalesce(length(home_team), 0) <= 100 AND coalesce(length(away_team), 0) <= 100
  AND coalesce(length(status), 0) <= 50 AND coalesce(json_valid(raw_json), true)
