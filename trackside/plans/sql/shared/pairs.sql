-- All matching arrivals and departures, and the entries without a match.
-- uses: entries
SELECT coalesce(a.timestamp, d.timestamp) AS timestamp, coalesce(a.id, d.id) AS id,
       coalesce(a.name, d.name) AS name, coalesce(a.locationx, d.locationx) AS locationx,
       coalesce(a.locationy, d.locationy) AS locationy, coalesce(a.vehicle, d.vehicle) AS vehicle,
       coalesce(a.platform, d.platform) AS platform,
       a.other_id AS idarr, a.other_name AS namearr, a.other_x AS locationxarr,
       a.other_y AS locationyarr, a.delay_s AS delayarr, a.listed_at AS timearr,
       d.other_id AS iddep, d.other_name AS namedep, d.other_x AS locationxdep,
       d.other_y AS locationydep, d.delay_s AS delaydep, d.listed_at AS timedep,
       CASE WHEN a.direction IS NULL THEN 'departure' WHEN d.direction IS NULL THEN 'arrival'
            ELSE 'both' END AS sides
FROM (FROM entries WHERE direction = 'arrival' AND timestamp IS NOT NULL) a
FULL JOIN (FROM entries WHERE direction = 'departure' AND timestamp IS NOT NULL) d
  ON a.id = d.id AND a.vehicle = d.vehicle AND a.platform = d.platform
 AND date_trunc('minute', a.timestamp) = date_trunc('minute', d.timestamp)
