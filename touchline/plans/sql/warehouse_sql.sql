SELECT league, count(DISTINCT id) AS matches, coalesce(sum(yellow_card), 0)::BIGINT AS yellow_cards,
       coalesce(sum(red_card), 0)::BIGINT AS red_cards,
       coalesce(sum(fouls_committed), 0)::BIGINT AS fouls
FROM stored_matches
LEFT JOIN (
    SELECT match_id, yellow_card, red_card FROM stored_player_stats
    UNION ALL BY NAME
    SELECT match_id, fouls_committed FROM stored_lineups
) ON match_id = id
WHERE season = '2023'
GROUP BY league
