-- uses: entries
SELECT id, direction, count(*) AS trains,
       count(*) FILTER ((element ->> '$.canceled') = '1') AS canceled,
       count(*) FILTER ((element ->> '$.isExtra') = '1') AS extra,
       count(*) FILTER ((element ->> '$.platforminfo.normal') = '0') AS moved,
       canceled / trains AS cancel_rate
FROM (FROM entries
      WHERE timestamp IS NOT NULL AND id IS NOT NULL AND vehicle IS NOT NULL
        AND listed_at IS NOT NULL
      QUALIFY 1 = row_number() OVER (
        PARTITION BY id, vehicle, direction, listed_at
        ORDER BY timestamp DESC, msg_partition DESC, msg_offset DESC, entry_no DESC))
GROUP BY id, direction
