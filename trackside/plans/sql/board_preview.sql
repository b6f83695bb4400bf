FROM board_history ORDER BY timestamp, id, vehicle LIMIT 10
