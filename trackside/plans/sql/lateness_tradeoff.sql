-- uses: judged_boards
WITH tried AS (SELECT *, unnest([0, 30, 60, 120, 300, 600, 900]) AS lateness_s FROM judged_boards),
judged AS (SELECT *, timestamp < reached - to_seconds(lateness_s) AS is_late FROM tried)
SELECT lateness_s, count(DISTINCT (msg_partition, msg_offset)) FILTER (is_late) AS late_messages,
       coalesce(sum(entries) FILTER (is_late), 0)::BIGINT AS late_entries,
       late_entries / sum(entries) AS late_share
FROM judged GROUP BY lateness_s
