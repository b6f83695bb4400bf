WITH mentions AS (
  SELECT timestamp, id, name, locationx AS x, locationy AS y, true AS polled FROM board_history
  UNION ALL SELECT timestamp, idarr, namearr, locationxarr, locationyarr, false FROM board_history
  UNION ALL SELECT timestamp, iddep, namedep, locationxdep, locationydep, false FROM board_history
),
judged AS (SELECT *, abs(x) <= 180 AND abs(y) <= 90 AND NOT (x = 0 AND y = 0) AS usable FROM mentions)
SELECT id, first(name ORDER BY timestamp DESC, name) FILTER (name IS NOT NULL) AS name,
       first(x ORDER BY timestamp DESC, x, y) FILTER (usable) AS locationx,
       first(y ORDER BY timestamp DESC, x, y) FILTER (usable) AS locationy,
       bool_or(polled) AS polled, count(*) AS mentions
FROM judged WHERE id IS NOT NULL GROUP BY id
