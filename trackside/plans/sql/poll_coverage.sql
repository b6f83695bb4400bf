-- uses: scheduled_polls
SELECT poller_id, station_id, count(cycle_no) AS expected,
       count(*) FILTER (answered = 2) AS complete, count(*) FILTER (answered = 1) AS one_sided,
       count(*) FILTER (answered = 0 AND tried > 0) AS failed,
       count(*) FILTER (tried = 0) AS skipped, complete / nullif(expected, 0) AS coverage
FROM listed LEFT JOIN scheduled_polls USING (poller_id, station_id)
GROUP BY poller_id, station_id
