-- The table while messages pause, if pairs are written at once; without the processing stamps.
-- uses: pairs
WITH reached AS (
  SELECT max(timestamp) FILTER (direction = 'arrival') - INTERVAL 120 SECOND AS arrivals,
         max(timestamp) FILTER (direction = 'departure') - INTERVAL 120 SECOND AS departures
  FROM entries
)
SELECT pairs.* EXCLUDE (sides) FROM pairs, reached
WHERE id IS NOT NULL AND vehicle IS NOT NULL
  AND (sides = 'both' OR (timestamp < arrivals AND timestamp < departures))
QUALIFY 1 = row_number() OVER (
  PARTITION BY timestamp, id, vehicle
  ORDER BY timearr IS NULL, timedep IS NULL, name DESC, locationx DESC, locationy DESC,
           platform DESC, idarr DESC, namearr DESC, locationxarr DESC, locationyarr DESC,
           delayarr DESC, timearr DESC, iddep DESC, namedep DESC, locationxdep DESC,
           locationydep DESC, delaydep DESC, timedep DESC)
