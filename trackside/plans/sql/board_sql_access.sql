FROM board_history
WHERE timestamp > (SELECT max(timestamp) FROM board_history) - INTERVAL 86400 SECOND
