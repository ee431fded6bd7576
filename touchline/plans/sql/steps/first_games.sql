SELECT * FROM match_feed
WHERE game_id IS NOT NULL
QUALIFY src_order = min(src_order) OVER (PARTITION BY league, season)
