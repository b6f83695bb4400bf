-- uses: stop_events
WITH changes AS (
  SELECT a.id, a.vehicle, a.listed_at, d.actual_at < a.actual_at + INTERVAL 180 SECOND AS broken
  FROM stop_events a JOIN stop_events d ON d.id = a.id AND d.vehicle <> a.vehicle
  WHERE a.direction = 'arrival' AND d.direction = 'departure'
    AND a.delay_s IS NOT NULL AND d.delay_s IS NOT NULL
    AND epoch_us(d.listed_at) - epoch_us(a.listed_at) BETWEEN 180000000 AND 900000000
)
SELECT timezone('UTC', listed_at)::DATE AS service_date, id, count(*) AS connections,
       count(*) FILTER (broken) AS missed,
       count(DISTINCT (vehicle, listed_at)) FILTER (broken) AS arrivals_hit,
       missed / connections AS missed_rate
FROM changes GROUP BY service_date, id
