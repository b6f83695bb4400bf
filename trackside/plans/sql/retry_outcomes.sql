-- uses: attempts
WITH requests AS (
  SELECT first(outcome ORDER BY response_id) AS first_outcome, count(*) AS tries,
         first(epoch_ms(requested_at) ORDER BY response_id) FILTER (outcome = 'ok')
           - first(epoch_ms(requested_at) ORDER BY response_id) AS waited_ms
  FROM attempts GROUP BY poller_id, cycle_no, station_id, direction
)
SELECT first_outcome, count(*) AS requests, count(*) FILTER (tries > 1) AS retried,
       count(waited_ms) AS rescued, rescued / nullif(retried, 0) AS rescue_rate,
       avg(waited_ms) / 1000 AS mean_rescue_s
FROM requests WHERE first_outcome <> 'ok' GROUP BY first_outcome
