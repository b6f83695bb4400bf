-- uses: documents
SELECT msg_partition, msg_offset, doc ->> '$.timestamp' AS timestamp_text,
       doc ->> '$.station' AS station, id, doc ->> '$.stationinfo.name' AS name,
       doc ->> '$.stationinfo.locationX' AS locationx_text,
       doc ->> '$.stationinfo.locationY' AS locationy_text,
       len(arrivals)::INT AS arrivals, len(departures)::INT AS departures
FROM documents
