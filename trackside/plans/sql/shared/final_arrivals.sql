SELECT *, timezone('UTC', timearr)::DATE AS service_date
FROM board_history WHERE timearr IS NOT NULL
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY id, vehicle, timearr)
    AND delayarr IS NOT NULL
