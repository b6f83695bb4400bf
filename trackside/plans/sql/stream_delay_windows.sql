-- uses: entries
SELECT id, direction, date_trunc('minute', timestamp) - to_minutes(back) AS window_start,
       count(*) AS entries, count(*) FILTER (delay_s >= 300) AS late_entries,
       avg(delay_s) AS mean_delay_s, max(delay_s) AS max_delay_s
FROM (SELECT *, unnest(range(5)) AS back FROM entries)
WHERE timestamp IS NOT NULL AND id IS NOT NULL AND delay_s IS NOT NULL GROUP BY ALL
