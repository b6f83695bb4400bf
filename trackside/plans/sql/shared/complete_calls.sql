FROM board_history
WHERE timearr IS NOT NULL AND delayarr IS NOT NULL AND timedep IS NOT NULL AND delaydep IS NOT NULL
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY id, vehicle, timearr)
