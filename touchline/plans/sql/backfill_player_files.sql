-- uses: file_rows, loaded_players
WITH usable AS (
    SELECT f.league, f.season, r.date, r.home_team, r.away_team, file_id, count(*) AS player_rows,
           sum(minutes)::BIGINT AS minutes, sum(goals)::BIGINT AS goals, coalesce(sum(xg), 0) AS xg
    FROM file_rows
    JOIN player_files f USING (file_id, game_id)
    JOIN valid_games USING (league, season, game_id)
    JOIN receivers r USING (league, season, date, home_key, away_key)
    WHERE team IS NOT NULL AND player_name IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM usable
ANTI JOIN loaded_players USING (league, season, date, home_team, away_team)
QUALIFY file_id = min(file_id) OVER (PARTITION BY league, season, date, home_team, away_team)
