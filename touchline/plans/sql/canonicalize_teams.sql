WITH spellings AS (
    SELECT feed, league, spelling, coalesce(a.canonical, spelling) AS canonical,
           count(*) AS mentions
    FROM (
        SELECT 'match_feed' AS feed, league, home_team AS spelling FROM match_feed
        UNION ALL SELECT 'match_feed', league, away_team FROM match_feed
        UNION ALL SELECT 'player_feed', league, team_title FROM player_feed
        UNION ALL SELECT 'lineup_feed', league, team FROM lineup_feed
    )
    LEFT JOIN team_aliases a USING (spelling)
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT *, bool_or(feed = 'match_feed') OVER (PARTITION BY league, canonical) AS known
FROM spellings
