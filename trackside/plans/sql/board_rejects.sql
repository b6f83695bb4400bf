-- uses: entries
SELECT msg_partition, msg_offset, appended_at, direction, entry_no,
       CASE WHEN timestamp IS NULL THEN 'null_timestamp' WHEN id IS NULL THEN 'null_id'
            WHEN vehicle IS NULL THEN 'null_vehicle' END AS reason
FROM entries JOIN board_messages USING (msg_partition, msg_offset) WHERE reason IS NOT NULL
UNION ALL
SELECT msg_partition, msg_offset, appended_at, NULL, NULL,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_value'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN arrivals IS NULL AND departures IS NULL THEN 'no_board'
            ELSE 'empty_board' END
FROM documents ANTI JOIN entries USING (msg_partition, msg_offset)
