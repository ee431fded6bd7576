SELECT file_id, league, season, game_id, line_no, line,
       [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT * EXCLUDE (body), regexp_split_to_array(body, '\r?\n') AS lines
          FROM player_files WHERE body <> '')
)
