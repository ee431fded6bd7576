-- uses: file_lines
SELECT file_id, season, target, fields AS header,
       [list_position(lowered, name) FOR name IN names IF list_contains(lowered, name)][1] AS place
FROM (SELECT *, [lower(f) FOR f IN fields] AS lowered FROM file_lines WHERE line_no = 1),
     (SELECT names[1] AS target, names FROM (VALUES
         (['team', 'team_title', 'team_name']), (['player_name', 'player', 'name']),
         (['minutes', 'time', 'min']), (['goals']), (['assists']), (['shots']),
         (['xg', 'expected_goals']), (['xa', 'expected_assists']),
         (['xg_chain', 'xgchain', 'xgchain_value']),
         (['xg_buildup', 'xgbuildup', 'xgbuildup_value']), (['key_passes', 'kp']),
         (['yellow_card', 'yellow_cards', 'yellow']), (['red_card', 'red_cards', 'red'])
     ) accepted(names))
WHERE list_unique(lowered) = len(lowered)
