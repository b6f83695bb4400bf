SELECT msg_partition, lag(msg_offset, 1, -1) OVER in_order + 1 AS first_offset,
       msg_offset - first_offset AS offsets, lag(appended_at) OVER in_order AS appended_before,
       appended_at AS appended_after, first_offset = 0 AS expired
FROM board_messages
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY offsets > 0
