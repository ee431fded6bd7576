WITH names AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(name)), '[\s\p{Z}]+', ' ', 'g')) AS folded
    FROM (
        SELECT league, season, coalesce(canonical, team) AS team, player_name AS name, true AS stats
        FROM stored_player_stats LEFT JOIN team_aliases ON spelling = team
        UNION
        SELECT league, season, team, player_name, false FROM stored_lineups
    )
), pairs AS (
    -- The built-in distance counts bytes, so each pair's characters are first renamed to ASCII.
    SELECT league, season, team, a.name AS stats_name, b.name AS lineup_name,
           array_to_string(list_sort(list_distinct(split(a.folded || b.folded, ''))), '')
               AS letters,
           array_to_string([chr(k::INT) FOR k IN range(1, 128)], '') AS codes,
           1 - levenshtein(translate(a.folded, letters, codes), translate(b.folded, letters, codes))
               / greatest(length(a.folded), length(b.folded)) AS similarity
    FROM names a JOIN names b USING (league, season, team)
    WHERE a.stats AND NOT b.stats AND a.folded <> '' AND b.folded <> ''
), links AS (
    SELECT * FROM pairs
    WHERE similarity >= 0.5
    QUALIFY count(*) OVER (PARTITION BY league, season, team, stats_name ORDER BY -similarity) = 1
        AND count(*) OVER (PARTITION BY league, season, team, lineup_name ORDER BY -similarity) = 1
)
SELECT league, season, team, stats_name, lineup_name, similarity
FROM (SELECT league, season, team, name AS stats_name FROM names WHERE stats)
LEFT JOIN links USING (league, season, team, stats_name)
