-- uses: scheduled_polls
SELECT poller_id, station_id, min(cycle_no) AS first_cycle, max(cycle_no) AS last_cycle,
       count(*) AS cycles, bool_or(cycle_no = last_run) AS ongoing
FROM (SELECT *, cycle_no - row_number() OVER (PARTITION BY poller_id, station_id ORDER BY cycle_no)
                AS stretch
      FROM scheduled_polls WHERE answered < 2)
GROUP BY poller_id, station_id, stretch
