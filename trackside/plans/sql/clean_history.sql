-- uses: versions
WITH letters AS (SELECT 'abcdefghijklmnopqrstuvwxyz' AS small),
cleaned AS (
  SELECT h.* REPLACE (
           if(v.id IS NULL, h.name, v.name) AS name,
           if(v.id IS NULL, h.locationx, v.locationx) AS locationx,
           if(v.id IS NULL, h.locationy, v.locationy) AS locationy,
           translate(trim(vehicle, ' '), small, upper(small)) AS vehicle,
           nullif(nullif(regexp_replace(translate(trim(platform, ' '), small, upper(small)),
                                        '^0+([0-9])', '\1'), ''), '?') AS platform,
           if(delayarr BETWEEN -600 AND 21600, delayarr, NULL) AS delayarr,
           if(abs(epoch_us(timearr) - epoch_us(timestamp)) <= 86400e6, timearr, NULL) AS timearr,
           if(delaydep BETWEEN -600 AND 21600, delaydep, NULL) AS delaydep,
           if(abs(epoch_us(timedep) - epoch_us(timestamp)) <= 86400e6, timedep, NULL) AS timedep),
         h AS original
  FROM board_history h
  ASOF LEFT JOIN versions v ON h.id = v.id AND timezone('UTC', h.timestamp)::DATE >= v.valid_from,
  letters
)
SELECT * EXCLUDE (original), list_filter([
         if(name IS DISTINCT FROM original.name, 'name', NULL),
         if(locationx IS DISTINCT FROM original.locationx, 'locationx', NULL),
         if(locationy IS DISTINCT FROM original.locationy, 'locationy', NULL),
         if(vehicle IS DISTINCT FROM original.vehicle, 'vehicle', NULL),
         if(platform IS DISTINCT FROM original.platform, 'platform', NULL),
         if(delayarr IS DISTINCT FROM original.delayarr, 'delayarr', NULL),
         if(timearr IS DISTINCT FROM original.timearr, 'timearr', NULL),
         if(delaydep IS DISTINCT FROM original.delaydep, 'delaydep', NULL),
         if(timedep IS DISTINCT FROM original.timedep, 'timedep', NULL)
       ], lambda changed: changed IS NOT NULL) AS repaired
FROM cleaned
QUALIFY 1 = row_number() OVER (PARTITION BY timestamp, id, vehicle
                               ORDER BY vehicle != original.vehicle, original.vehicle)
