-- Every message with its header. doc is null unless the value is a whole JSON object.
WITH decoded AS (SELECT *, try(decode(value)) AS text FROM board_messages),
parsed AS (
  SELECT * EXCLUDE (text),
         CASE WHEN try(json_type(text)) = 'OBJECT' THEN try_cast(text AS JSON) END AS doc
  FROM decoded
),
numbered AS (
  SELECT *, try_cast(regexp_extract(doc ->> '$.timestamp', '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1)
                     AS BIGINT) AS epoch_s
  FROM parsed
)
SELECT * EXCLUDE (epoch_s),
       CASE WHEN epoch_s BETWEEN 0 AND 253402300799
            THEN make_timestamptz(epoch_s * 1000000) END AS timestamp,
       doc ->> '$.stationinfo.id' AS id,
       CASE WHEN json_type(doc, '$.arrivals.arrival') = 'ARRAY'
            THEN json_extract(doc, '$.arrivals.arrival[*]') END AS arrivals,
       CASE WHEN json_type(doc, '$.departures.departure') = 'ARRAY'
            THEN json_extract(doc, '$.departures.departure[*]') END AS departures
FROM numbered
