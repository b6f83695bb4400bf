-- uses: hops, directory
WITH ticks AS (
  SELECT *, unnest(range(date_trunc('minute', left_at), reached_at, INTERVAL 1 MINUTE)) AS minute_at
  FROM hops WHERE epoch(reached_at) - epoch(left_at) BETWEEN 1 AND 7200
)
SELECT vehicle, departure_listed_at, minute_at, from_id, to_id,
       (epoch(minute_at) - epoch(left_at)) / (epoch(reached_at) - epoch(left_at)) AS progress,
       a.locationx + progress * (b.locationx::DOUBLE - a.locationx) AS locationx,
       a.locationy + progress * (b.locationy::DOUBLE - a.locationy) AS locationy
FROM ticks JOIN directory a ON a.id = from_id JOIN directory b ON b.id = to_id
WHERE minute_at >= left_at AND a.locationx IS NOT NULL AND b.locationx IS NOT NULL
