WITH cleaned AS (
  SELECT *, regexp_replace(translate(trim(platform, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '^0+([0-9])', '\1') AS label
  FROM board_history WHERE timedep IS NOT NULL
)
SELECT id, vehicle, timestamp AS changed_at, timedep,
       lag(label) OVER (PARTITION BY id, vehicle, timedep ORDER BY timestamp) AS old_platform,
       label AS new_platform,
       date_diff('second', timestamp, timedep) + coalesce(delaydep, 0) AS notice_s
FROM cleaned WHERE label NOT IN ('', '?') QUALIFY old_platform <> new_platform
