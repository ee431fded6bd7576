WITH kept AS (
    SELECT * FROM news_feed
    WHERE length(url) <= 255 AND coalesce(json_valid(content_json), true)
      AND (embedding IS NULL
           OR len(embedding) = 1536 AND len([v FOR v IN embedding IF isfinite(v)]) = 1536)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY src_order) = 1
)
SELECT url, src_order, title,
       CASE WHEN date_omitted THEN TIMESTAMP '2026-01-01' ELSE published_date END AS published_date,
       (SELECT last(CASE WHEN type = 'VARCHAR' THEN value ->> '$' END ORDER BY id)
        FROM json_each(content_json) WHERE key = 'league') AS league,
       embedding IS NOT NULL AS has_embedding
FROM kept
