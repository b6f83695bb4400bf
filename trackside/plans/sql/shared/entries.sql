-- One typed row per element of a board.
-- uses: boards
WITH elements AS (
  SELECT * EXCLUDE (elements), unnest(elements) AS element,
         (generate_subscripts(elements, 1) - 1)::INT AS entry_no
  FROM boards
),
texts AS (
  SELECT *, station ->> '$.locationX' AS float_x, station ->> '$.locationY' AS float_y,
         element ->> '$.stationinfo.locationX' AS float_other_x,
         element ->> '$.stationinfo.locationY' AS float_other_y,
         element ->> '$.delay' AS whole_delay, element ->> '$.time' AS whole_time
  FROM elements
),
numbers AS (
  SELECT msg_partition, msg_offset, direction, entry_no, timestamp, timestamp_text, id, station,
         element,
         try_cast(regexp_extract(COLUMNS('^float_'), '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS FLOAT),
         try_cast(regexp_extract(COLUMNS('^whole_'), '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT)
  FROM texts
)
SELECT msg_partition, msg_offset, direction, entry_no, timestamp, id,
       station ->> '$.name' AS name, float_x AS locationx, float_y AS locationy,
       element ->> '$.vehicle' AS vehicle, element ->> '$.platform' AS platform,
       element ->> '$.stationinfo.id' AS other_id, element ->> '$.stationinfo.name' AS other_name,
       float_other_x AS other_x, float_other_y AS other_y, try_cast(whole_delay AS INT) AS delay_s,
       CASE WHEN whole_time BETWEEN 0 AND 253402300799
            THEN make_timestamptz(whole_time * 1000000) END AS listed_at,
       timestamp_text, element
FROM numbers
