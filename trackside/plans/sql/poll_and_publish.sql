-- uses: answers
SELECT poller_id, cycle_no, station_id, direction AS key, response_id, body AS value
FROM answers
QUALIFY bool_and(outcome = 'ok') OVER (PARTITION BY poller_id, cycle_no, station_id)
