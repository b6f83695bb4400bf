WITH marked AS (
  SELECT *, coalesce(epoch(timestamp) - epoch(lag(timestamp) OVER call_rows) > 300, true)
            OR (platform, delayarr, delaydep, idarr, iddep) IS DISTINCT FROM
               lag((platform, delayarr, delaydep, idarr, iddep)) OVER call_rows AS starts
  FROM board_history
  WINDOW call_rows AS (PARTITION BY id, vehicle, timearr, timedep ORDER BY timestamp)
)
SELECT id, vehicle, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(*) AS observations, platform, idarr, delayarr, timearr, iddep, delaydep, timedep
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY id, vehicle, timearr, timedep ORDER BY timestamp)
                AS interval_no
      FROM marked)
GROUP BY id, vehicle, platform, idarr, delayarr, timearr, iddep, delaydep, timedep, interval_no
