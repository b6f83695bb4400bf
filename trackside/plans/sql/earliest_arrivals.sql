-- uses: hops, hub
WITH RECURSIVE rides AS (
  SELECT *, timezone('UTC', left_at)::DATE AS service_date FROM hops WHERE reached_at > left_at
),
visits(service_date, id, visited_at) AS (
  SELECT DISTINCT service_date, (FROM hub), timezone('UTC', service_date::TIMESTAMP) FROM rides
  UNION
  SELECT r.service_date, to_id, reached_at
  FROM visits v JOIN rides r
    ON r.service_date = v.service_date AND from_id = id AND visited_at <= left_at
)
SELECT service_date, id, min(visited_at) AS reached_at FROM visits GROUP BY ALL
