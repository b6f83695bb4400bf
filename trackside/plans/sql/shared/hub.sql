SELECT id FROM board_history GROUP BY id ORDER BY count(*) DESC, id LIMIT 1
