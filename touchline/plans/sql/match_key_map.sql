-- uses: keyed_matches
SELECT league, season, date, home_key, away_key, max(id) AS match_id, count(*) AS candidates
FROM keyed_matches
GROUP BY ALL
