WITH cells AS (
    SELECT 'player_feed' AS feed, league, season, column_name, cell
    FROM player_feed UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (time, goals, assists, shots, kp, yellow_cards, red_cards))
    UNION ALL
    SELECT 'lineup_feed', league, season, column_name, cell
    FROM lineup_feed UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (shots_on_target, fouls_committed, fouls_suffered, offsides, saves,
                                 goals_conceded))
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                   THEN try_cast(cell AS DOUBLE) END AS number,
           try_cast(trunc(number) AS INTEGER) AS cut
    FROM cells
)
SELECT feed, league, season, column_name,
       count(*) FILTER (coalesce(cell, '') = '') AS missing,
       count(*) FILTER (cut = number) AS whole,
       count(*) FILTER (cut <> number) AS truncated,
       count(*) FILTER (cell <> '' AND cut IS NULL) AS junk,
       coalesce(sum(cut), 0)::BIGINT AS total
FROM parsed
GROUP BY ALL
