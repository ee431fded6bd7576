SELECT * EXCLUDE (fetched_at) FROM match_feed
