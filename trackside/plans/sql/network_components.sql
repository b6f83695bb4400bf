-- uses: hops
WITH RECURSIVE links AS (SELECT from_id, to_id FROM hops UNION SELECT to_id, from_id FROM hops),
reach(id, other) AS (
  SELECT DISTINCT id, id FROM board_history
  UNION
  SELECT id, to_id FROM reach JOIN links ON from_id = other
)
SELECT id, min(other) AS component_id, count(*) AS component_size FROM reach GROUP BY id
