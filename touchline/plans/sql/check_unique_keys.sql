SELECT 'match_feed' AS feed, min(src_order) AS first_src_order, max(src_order) AS last_src_order,
       count(*) AS occurrences
FROM match_feed
WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY league, season, date::DATE, home_team, away_team HAVING count(*) > 1
UNION ALL
SELECT 'fixture_feed', min(src_order), max(src_order), count(*)
FROM fixture_feed GROUP BY fixture_id HAVING count(fixture_id) > 1
UNION ALL
SELECT 'news_feed', min(src_order), max(src_order), count(*)
FROM news_feed GROUP BY url HAVING count(url) > 1
