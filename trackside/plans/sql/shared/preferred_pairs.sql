-- The one pair per key that the table keeps.
-- uses: pairs
SELECT * EXCLUDE (sides) FROM pairs
WHERE id IS NOT NULL AND vehicle IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY timestamp, id, vehicle
  ORDER BY timearr IS NULL, timedep IS NULL, name DESC, locationx DESC, locationy DESC,
           platform DESC, idarr DESC, namearr DESC, locationxarr DESC, locationyarr DESC,
           delayarr DESC, timearr DESC, iddep DESC, namedep DESC, locationxdep DESC,
           locationydep DESC, delaydep DESC, timedep DESC)
