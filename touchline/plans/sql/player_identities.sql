-- uses: link_players
WITH RECURSIVE edges AS (
    SELECT league, unnest([[stats_name, 'player_stats'], [lineup_name, 'lineups']]) AS member,
           unnest([[lineup_name, 'lineups'], [stats_name, 'player_stats']]) AS neighbour
    FROM link_players WHERE lineup_name IS NOT NULL
), reach AS (
    SELECT league, node, node AS member
    FROM (SELECT league, [player_name, 'player_stats'] AS node FROM stored_player_stats
          UNION SELECT league, [player_name, 'lineups'] FROM stored_lineups)
    UNION
    SELECT league, node, neighbour FROM reach JOIN edges USING (league, member)
)
SELECT league, node[2] AS source, node[1] AS player_name, min(member)[2] AS identity_source,
       min(member)[1] AS identity_name, count(*) AS group_size
FROM reach
GROUP BY league, node
