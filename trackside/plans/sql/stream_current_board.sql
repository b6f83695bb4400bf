-- uses: entries
WITH newest AS (
  SELECT id, direction, max(timestamp) AS timestamp FROM boards
  WHERE id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
)
SELECT id, direction, timestamp,
       coalesce(list_sort(list(DISTINCT vehicle) FILTER (vehicle IS NOT NULL)), []) AS vehicles,
       count(DISTINCT vehicle) FILTER (delay_s >= 300)::INT AS late_vehicles,
       max(delay_s) FILTER (vehicle IS NOT NULL) AS max_delay_s
FROM newest LEFT JOIN entries USING (id, direction, timestamp) GROUP BY ALL
