SELECT count(id) AS observations FROM board_history
