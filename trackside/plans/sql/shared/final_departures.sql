FROM board_history WHERE timedep IS NOT NULL
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY id, vehicle, timedep)
