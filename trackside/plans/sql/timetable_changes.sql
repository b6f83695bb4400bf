WITH daily AS (
  SELECT vehicle, id, timezone('UTC', timedep)::DATE AS service_date, min(timedep) AS new_timedep
  FROM board_history WHERE abs(epoch(timedep) - epoch(timestamp)) <= 86400 GROUP BY ALL
),
compared AS (
  SELECT vehicle, id, service_date,
         lag(new_timedep) OVER (PARTITION BY vehicle, id ORDER BY service_date) AS old_timedep,
         new_timedep, date_diff('second', old_timedep, new_timedep) % 86400 AS forward_s
  FROM daily
)
SELECT * EXCLUDE (forward_s), if(forward_s < 43200, forward_s, forward_s - 86400)::INT AS shift_s
FROM compared WHERE forward_s <> 0
