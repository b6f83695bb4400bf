FROM board_history
QUALIFY timestamp >= max(timestamp) OVER () - INTERVAL 72 HOUR
     OR timearr IS NOT NULL AND timestamp = max(timestamp) OVER (PARTITION BY id, vehicle, timearr)
     OR timedep IS NOT NULL AND timestamp = max(timestamp) OVER (PARTITION BY id, vehicle, timedep)
