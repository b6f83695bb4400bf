-- uses: entries
WITH nested AS (SELECT *, direction || 's.' || direction || '.' AS prefix FROM entries),
objects AS (
  SELECT msg_partition, msg_offset, unnest([
    ('', doc, ['timestamp', 'station', 'stationinfo', 'arrivals', 'departures']),
    ('stationinfo.', json_extract(doc, '$.stationinfo'), ['locationX', 'locationY', 'id', 'name']),
    ('arrivals.', json_extract(doc, '$.arrivals'), ['arrival']),
    ('departures.', json_extract(doc, '$.departures'), ['departure'])]) AS place
  FROM documents
  UNION ALL
  SELECT msg_partition, msg_offset, unnest([
    (prefix, element, ['id', 'delay', 'station', 'stationinfo', 'time', 'vehicle', 'vehicleinfo',
                       'platform', 'platforminfo', 'canceled', 'left', 'isExtra',
                       'departureConnection']),
    (prefix || 'stationinfo.', json_extract(element, '$.stationinfo'),
     ['locationX', 'locationY', 'id', 'name']),
    (prefix || 'vehicleinfo.', json_extract(element, '$.vehicleinfo'),
     ['name', 'shortname', 'number', 'type', 'locationx', 'locationy', '@id']),
    (prefix || 'platforminfo.', json_extract(element, '$.platforminfo'), ['name', 'normal'])])
  FROM nested
),
found AS (SELECT *, unnest(json_keys(place[2])) AS field FROM objects)
SELECT place[1] || field AS field_path, count(DISTINCT (msg_partition, msg_offset)) AS messages,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM found JOIN board_messages USING (msg_partition, msg_offset)
WHERE NOT list_contains(place[3], field) GROUP BY field_path
