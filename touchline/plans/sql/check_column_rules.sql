SELECT DISTINCT feed, src_order, finding[1] AS column_name, finding[2] AS rule
FROM (
    SELECT 'fixture_feed' AS feed, src_order, unnest([
        ('fixture_id', 'required', fixture_id IS NULL),
        ('date', 'required', date IS NULL),
        ('home_team', 'length', length(home_team) > 100),
        ('away_team', 'length', length(away_team) > 100),
        ('status', 'length', length(status) > 50),
        ('raw_json', 'json', NOT json_valid(raw_json))
    ]) AS finding
    FROM fixture_feed
    UNION ALL
    SELECT 'news_feed', src_order, unnest([
        ('url', 'required', url IS NULL),
        ('url', 'length', length(url) > 255),
        ('content_json', 'json', NOT json_valid(content_json)),
        ('embedding', 'dimension',
         len(embedding) <> 1536 OR len([v FOR v IN embedding IF isfinite(v)]) <> 1536)
    ])
    FROM news_feed
)
WHERE finding[3]
