-- uses: dated_lineups
SELECT league, fetch_day, count(*) AS feed_rows, count(*) FILTER (game_date IS NULL) AS bad_labels,
       count(*) FILTER (fetch_day - game_date > 2) AS late_rows,
       max(fetch_day - game_date)::INT AS max_lag_days
FROM (SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day FROM dated_lineups)
GROUP BY ALL
