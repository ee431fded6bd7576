-- uses: new_matches
SELECT league, season, date, home_team, away_team, home_score, away_score,
       home_xg::VARCHAR::DOUBLE AS home_xg, away_xg::VARCHAR::DOUBLE AS away_xg,
       NULL::BIGINT AS game_id
FROM stored_matches
UNION ALL BY NAME
SELECT * EXCLUDE (home_key, away_key) FROM new_matches
