-- uses: xg_underperformers, buildup_leaders, fouls_per_game
SELECT *, count(*) OVER (PARTITION BY league, report) AS total_rows
FROM (
    SELECT league, 'xg_underperformers' AS report, place, team, player_name,
           performance_vs_xg AS value
    FROM xg_underperformers
    UNION ALL
    SELECT league, 'buildup_leaders', place, team, player_name, total_buildup FROM buildup_leaders
    UNION ALL
    SELECT league, 'fouls_per_game', place, team, NULL, avg_fouls_per_game FROM fouls_per_game
)
QUALIFY place <= 15
