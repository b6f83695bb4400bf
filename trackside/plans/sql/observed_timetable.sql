-- uses: stop_events
WITH events AS (
  SELECT *, strftime(listed_at, '%H:%M:%S') AS listed_time, listed_at::DATE AS day,
         CASE WHEN platform NOT IN ('', '?') THEN platform END AS named
  FROM stop_events WHERE abs(epoch_us(listed_at) - epoch_us(last_seen)) <= 86400e6
), counted AS (
  SELECT *, count(named) OVER (PARTITION BY id, vehicle, direction, listed_time, named) AS uses,
         count(other_id) OVER (PARTITION BY id, vehicle, direction, listed_time, other_id) AS runs
  FROM events
)
SELECT id, vehicle, direction, listed_time, count(DISTINCT day) AS days, min(day) AS first_date,
       max(day) AS last_date, list_sort(list(DISTINCT isodow(day)::INT)) AS weekdays,
       first(named ORDER BY uses DESC, named) AS platform,
       first(other_id ORDER BY runs DESC, other_id) AS other_id
FROM counted
GROUP BY ALL
