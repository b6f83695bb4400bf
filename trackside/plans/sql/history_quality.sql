SELECT timezone('UTC', timestamp)::DATE AS snapshot_date, id, count(*) AS observations,
       count(*) FILTER ((timearr IS NULL) <> (timedep IS NULL)) AS half_rows,
       count(*) FILTER (timearr IS NULL AND timedep IS NULL) AS no_times,
       count(*) FILTER (platform IS NULL OR trim(platform, ' ') IN ('', '?')) AS no_platform,
       count(*) FILTER (timearr IS NOT NULL AND delayarr IS NULL
                        OR timedep IS NOT NULL AND delaydep IS NULL) AS no_delay,
       count(*) FILTER (least(delayarr, delaydep) < -600
                        OR greatest(delayarr, delaydep) > 21600) AS odd_delay,
       count(*) FILTER (abs(epoch(timearr) - epoch(timestamp)) > 86400
                        OR abs(epoch(timedep) - epoch(timestamp)) > 86400) AS odd_time,
       count(*) FILTER (locationx IS NULL OR locationy IS NULL
                        OR locationx = 0 AND locationy = 0) AS no_location,
       count(*) FILTER (name IS NULL) AS no_name
FROM board_history GROUP BY ALL
