-- One row per message and direction that has an array, even an empty one.
-- uses: documents
SELECT msg_partition, msg_offset, appended_at, timestamp, id, direction, elements,
       doc ->> '$.timestamp' AS timestamp_text, doc -> '$.stationinfo' AS station
FROM (SELECT *, 'arrival' AS direction, arrivals AS elements FROM documents
      UNION ALL
      SELECT *, 'departure', departures FROM documents)
WHERE elements IS NOT NULL
