-- Every listed station in every minute of its poller's schedule.
-- uses: listed, attempts
WITH schedule AS (
  SELECT poller_id, unnest(range(min(cycle_no), max(cycle_no) + 1)) AS cycle_no,
         max(cycle_no) AS last_run
  FROM poll_responses GROUP BY poller_id
)
SELECT poller_id, station_id, cycle_no, last_run, count(response_id) AS tried,
       count(DISTINCT direction) FILTER (outcome = 'ok' AND direction IN ('arrival', 'departure'))
         AS answered
FROM listed JOIN schedule USING (poller_id)
LEFT JOIN attempts USING (poller_id, station_id, cycle_no)
GROUP BY ALL
