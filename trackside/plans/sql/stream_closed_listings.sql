-- uses: entries
WITH snapshots AS (
  SELECT id, vehicle, direction, timestamp, max(delay_s) AS delay_s FROM entries
  WHERE timestamp IS NOT NULL AND id IS NOT NULL AND vehicle IS NOT NULL GROUP BY ALL
),
gaps AS (
  SELECT *, epoch(timestamp)
            - epoch(lag(timestamp) OVER (PARTITION BY id, vehicle, direction ORDER BY timestamp))
            AS gap_s
  FROM snapshots
)
SELECT id, vehicle, direction, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(*) AS snapshots, last(delay_s ORDER BY timestamp) AS final_delay_s,
       max(delay_s) AS max_delay_s
FROM (SELECT *, count(*) FILTER (gap_s > 180)
                  OVER (PARTITION BY id, vehicle, direction ORDER BY timestamp) AS listing
      FROM gaps)
GROUP BY id, vehicle, direction, listing
