-- uses: entries
WITH readings AS (
  SELECT id, vehicle, listed_at AS timedep, timestamp, max(delay_s) AS delaydep FROM entries
  WHERE direction = 'departure' AND timestamp IS NOT NULL AND id IS NOT NULL
    AND vehicle IS NOT NULL AND listed_at IS NOT NULL AND delay_s IS NOT NULL
  GROUP BY ALL
),
levels AS (
  SELECT *, coalesce(max(timestamp) FILTER (delaydep >= 300) OVER earlier
                     > coalesce(max(timestamp) FILTER (delaydep <= 180) OVER earlier, '-infinity'),
                     false) AS under_alert
  FROM readings
  WINDOW earlier AS (PARTITION BY id, vehicle, timedep ORDER BY timestamp
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id, vehicle, timedep, timestamp,
       CASE WHEN under_alert THEN 'cleared' ELSE 'raised' END AS action, delaydep
FROM levels WHERE CASE WHEN under_alert THEN delaydep <= 180 ELSE delaydep >= 300 END
