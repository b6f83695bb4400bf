-- uses: sightings
WITH forecasts AS (
  SELECT direction, floor((epoch(listed_at) - epoch(timestamp)) / 60) AS ahead,
         delay_s::BIGINT - arg_max(delay_s, timestamp) OVER same_stop AS error_s
  FROM sightings WHERE delay_s IS NOT NULL
  WINDOW same_stop AS (PARTITION BY id, vehicle, direction, listed_at)
  QUALIFY timestamp < max(timestamp) OVER same_stop
)
SELECT direction, least(greatest(ahead, -1), 60)::INT AS lead_minutes, count(*) AS forecasts,
       count(*) FILTER (abs(error_s) <= 60) AS within_minute, avg(error_s) AS mean_error_s,
       avg(abs(error_s)) AS mean_abs_error_s
FROM forecasts GROUP BY ALL
