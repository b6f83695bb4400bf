-- uses: entries
WITH keyed AS (
  SELECT *, date_trunc('minute', timestamp) AS minute FROM entries
  WHERE timestamp IS NOT NULL AND id IS NOT NULL AND vehicle IS NOT NULL
),
judged AS (
  SELECT e.id, e.direction,
         CASE WHEN bool_or(e.minute = c.minute AND e.platform = c.platform) THEN 'paired'
              WHEN bool_or(e.minute = c.minute AND (e.platform IS NULL OR c.platform IS NULL))
                THEN 'null_platform'
              WHEN bool_or(e.minute = c.minute) THEN 'platform_differs'
              WHEN min(abs(epoch(e.timestamp) - epoch(c.timestamp))) <= 60 THEN 'minute_boundary'
              ELSE 'no_counterpart' END AS cause
  FROM keyed e
  LEFT JOIN keyed c ON c.id = e.id AND c.vehicle = e.vehicle AND c.direction <> e.direction
  GROUP BY e.id, e.direction, e.msg_partition, e.msg_offset, e.entry_no
)
SELECT id, direction, cause, count(*) AS entries FROM judged GROUP BY ALL
