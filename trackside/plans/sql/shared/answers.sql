-- uses: listed, attempts
WITH requests AS (
  SELECT *, unnest(['arrival', 'departure']) AS direction
  FROM (SELECT DISTINCT poller_id, cycle_no FROM poll_responses) JOIN listed USING (poller_id)
)
SELECT poller_id, cycle_no, station_id, direction, coalesce(a.outcome, 'missing') AS outcome,
       count(response_id) OVER request AS attempts, response_id,
       CASE WHEN a.outcome = 'ok' THEN a.body END AS body
FROM requests LEFT JOIN attempts a USING (poller_id, cycle_no, station_id, direction)
WINDOW request AS (PARTITION BY poller_id, cycle_no, station_id, direction)
QUALIFY response_id IS NOT DISTINCT FROM coalesce(
  min(response_id) FILTER (a.outcome = 'ok') OVER request, max(response_id) OVER request)
