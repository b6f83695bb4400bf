-- uses: judged_boards
SELECT msg_partition, msg_offset, direction, id, timestamp,
       reached - INTERVAL 60 SECOND AS watermark_at,
       date_diff('second', timestamp, watermark_at) AS behind_s, entries
FROM judged_boards WHERE timestamp < watermark_at
