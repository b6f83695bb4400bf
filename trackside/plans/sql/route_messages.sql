-- uses: documents
SELECT msg_partition, msg_offset,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_value'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN len(arrivals) > 0 AND len(departures) > 0 THEN 'both'
            WHEN len(arrivals) > 0 THEN 'arrival'
            WHEN len(departures) > 0 THEN 'departure'
            WHEN len(arrivals) = 0 OR len(departures) = 0 THEN 'empty_board'
            ELSE 'no_board' END AS route,
       CASE WHEN route IN ('arrival', 'departure')
            THEN key IS NOT DISTINCT FROM encode(route) END AS key_agrees
FROM documents
