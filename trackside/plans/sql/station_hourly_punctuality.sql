-- uses: stop_events
SELECT id, direction, time_bucket(INTERVAL 1 HOUR, listed_at) AS hour_start, count(*) AS trains,
       count(*) FILTER (delay_s >= 300) AS late, 1 - late / trains AS punctuality,
       avg(delay_s) AS mean_delay_s,
       list_sort(list(delay_s))[(50 * trains + 99) // 100] AS p50_delay_s,
       list_sort(list(delay_s))[(90 * trains + 99) // 100] AS p90_delay_s,
       max(delay_s) AS max_delay_s
FROM stop_events WHERE delay_s IS NOT NULL GROUP BY id, direction, hour_start
