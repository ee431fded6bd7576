SELECT m.*,
       (SELECT count(*) FROM stored_player_stats WHERE match_id = m.id) AS player_rows,
       (SELECT count(*) FROM stored_lineups WHERE match_id = m.id) AS lineup_rows
FROM stored_matches m
