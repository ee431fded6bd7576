-- uses: load_news_articles, receivers
WITH articles AS (
    SELECT DISTINCT a.url, a.league,
           CASE WHEN NOT date_omitted THEN a.published_date::DATE END AS published,
           (SELECT last(value ORDER BY id) FROM json_each(content_json) WHERE key = 'teams') AS teams
    FROM load_news_articles a JOIN news_feed USING (src_order)
), named AS (
    SELECT url, league, published,
           CASE WHEN json_array_length(teams) = 2
                 AND json_type(teams, '$[0]') = 'VARCHAR' AND json_type(teams, '$[1]') = 'VARCHAR'
                THEN list_sort([coalesce(one.canonical, teams ->> 0),
                                coalesce(two.canonical, teams ->> 1)]) END AS clubs
    FROM articles
    LEFT JOIN team_aliases one ON one.spelling = (teams ->> 0)
    LEFT JOIN team_aliases two ON two.spelling = (teams ->> 1)
)
SELECT url, n.league,
       CASE WHEN n.league IS NULL OR clubs IS NULL THEN 'no_clubs'
            WHEN published IS NULL THEN 'no_date'
            WHEN game_id IS NULL THEN 'no_match' ELSE 'linked' END AS status,
       season, game_id, date
FROM named n
LEFT JOIN receivers r ON r.league = n.league AND list_sort([home_key, away_key]) = clubs
                     AND published - date BETWEEN 0 AND 7
QUALIFY row_number() OVER (PARTITION BY url ORDER BY date DESC, game_id DESC, season DESC) = 1
