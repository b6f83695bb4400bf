SELECT timestamp, id, vehicle, platform, 'arrival' AS direction, timearr AS listed_at,
       delayarr AS delay_s, idarr AS other_id
FROM board_history WHERE timearr IS NOT NULL
UNION ALL
SELECT timestamp, id, vehicle, platform, 'departure', timedep, delaydep, iddep
FROM board_history WHERE timedep IS NOT NULL
