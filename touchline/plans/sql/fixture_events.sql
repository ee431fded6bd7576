-- uses: valid_snapshots
WITH elements AS (
    SELECT fixture_id, generate_subscripts(items, 1)::INT AS event_no, unnest(items) AS item
    FROM (SELECT fixture_id, json_extract(raw_json, '$.events[*]') AS items
          FROM valid_snapshots WHERE age = 1)
), members AS (
    SELECT fixture_id, event_no, m.key, m.id,
           CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$' END AS words,
           CASE WHEN m.type LIKE '%BIGINT' THEN try_cast(m.value AS INTEGER) END AS number
    FROM elements, json_each(item) m
)
SELECT fixture_id, event_no,
       last(number ORDER BY id) FILTER (key = 'minute') AS minute,
       last(words ORDER BY id) FILTER (key = 'type') AS type,
       last(words ORDER BY id) FILTER (key = 'team') AS team,
       last(words ORDER BY id) FILTER (key = 'player') AS player
FROM elements LEFT JOIN members USING (fixture_id, event_no)
GROUP BY ALL
