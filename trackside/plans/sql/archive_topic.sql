SELECT msg_partition, msg_offset, appended_at, key, value,
       timezone('UTC', appended_at)::DATE AS append_date,
       hour(timezone('UTC', appended_at))::INT AS append_hour
FROM board_messages
