-- uses: ordered_events
WITH marked AS (
  SELECT *, coalesce(epoch(listed_at) - epoch(lag(listed_at) OVER same_train) > 7200, true) AS starts,
         id <> lag(id) OVER same_train AS moved
  FROM ordered_events WINDOW same_train AS (PARTITION BY vehicle ORDER BY place)
)
SELECT vehicle, min(listed_at) AS started_at, max(listed_at) AS ended_at,
       list(id ORDER BY place) FILTER (starts OR moved) AS stations, count(*) AS stop_events,
       first(delay_s ORDER BY place) AS start_delay_s, last(delay_s ORDER BY place) AS end_delay_s,
       max(delay_s) AS max_delay_s
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY vehicle ORDER BY place) AS journey FROM marked)
GROUP BY vehicle, journey
