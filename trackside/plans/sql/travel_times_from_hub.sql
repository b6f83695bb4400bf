-- The cheapest walk of each length to each station; no shortest path is longer than there are stations.
-- uses: hops, hub
WITH RECURSIVE fastest AS (SELECT from_id, to_id, min(planned_s) AS cost_s FROM hops GROUP BY ALL),
stations AS (SELECT DISTINCT id FROM board_history),
walks(id, running_s, links) AS (
  SELECT id, 0::BIGINT, 0 FROM hub
  UNION ALL
  SELECT to_id, min(running_s + cost_s), links + 1 FROM walks JOIN fastest ON from_id = id
  WHERE links < (SELECT count(*) FROM stations) GROUP BY to_id, links
)
SELECT id, running_s, links FROM stations LEFT JOIN walks USING (id)
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY running_s, links)
