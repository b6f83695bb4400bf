-- uses: boards
WITH heard AS (
  SELECT DISTINCT id, direction, timestamp FROM boards WHERE id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT *, date_diff('second', silent_from, coalesce(resumed_at, (SELECT max(timestamp) FROM heard)))
          AS silent_s
FROM (SELECT id, direction, timestamp AS silent_from,
             lead(timestamp) OVER (PARTITION BY id, direction ORDER BY timestamp) AS resumed_at
      FROM heard)
WHERE silent_s > 180
