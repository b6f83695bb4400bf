-- The boards with entries, and how far the slower direction had come before their minute.
-- uses: boards
WITH filled AS (
  SELECT *, date_trunc('minute', appended_at) AS minute FROM boards
  WHERE len(elements) > 0 AND timestamp IS NOT NULL
),
progress AS (
  SELECT m.minute, f.direction, max(f.timestamp) AS reached
  FROM (SELECT DISTINCT minute FROM filled) m JOIN filled f ON f.minute < m.minute
  GROUP BY ALL
),
slower AS (SELECT minute, min(reached) AS reached FROM progress GROUP BY minute HAVING count(*) = 2)
SELECT msg_partition, msg_offset, direction, id, timestamp, reached, len(elements) AS entries
FROM filled LEFT JOIN slower USING (minute)
