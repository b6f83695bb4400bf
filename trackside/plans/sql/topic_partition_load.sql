WITH timed AS (SELECT *, date_trunc('minute', appended_at) AS minute_start FROM board_messages),
cells AS (
  SELECT minute_start, unnest((SELECT list(DISTINCT msg_partition) FROM timed)) AS msg_partition
  FROM (SELECT DISTINCT minute_start FROM timed)
)
SELECT msg_partition, minute_start, count(msg_offset) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes, max(msg_offset) AS last_offset,
       count(msg_offset) / sum(count(msg_offset)) OVER (PARTITION BY minute_start) AS message_share
FROM cells LEFT JOIN timed USING (msg_partition, minute_start)
GROUP BY msg_partition, minute_start
