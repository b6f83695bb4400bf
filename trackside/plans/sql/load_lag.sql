WITH lags AS (
  SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start,
         timearr IS NOT NULL AND timedep IS NOT NULL AS paired,
         floor((epoch_us(loaded_at_df) - epoch_us(timestamp)) / 1000)::BIGINT AS parse_ms,
         floor((epoch_us(loaded_at) - epoch_us(timestamp)) / 1000)::BIGINT AS total_ms
  FROM board_history WHERE loaded_at IS NOT NULL AND loaded_at_df IS NOT NULL
)
SELECT hour_start, paired, count(*) AS observations, count(*) FILTER (parse_ms < 0) AS negative_lags,
       list_sort(list(parse_ms))[(50 * count(*) + 99) // 100] AS parse_p50_ms,
       list_sort(list(parse_ms))[(95 * count(*) + 99) // 100] AS parse_p95_ms,
       list_sort(list(total_ms))[(50 * count(*) + 99) // 100] AS total_p50_ms,
       list_sort(list(total_ms))[(95 * count(*) + 99) // 100] AS total_p95_ms,
       max(total_ms) AS total_max_ms
FROM lags GROUP BY hour_start, paired
