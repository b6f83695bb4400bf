-- uses: entries
WITH kept AS (
  FROM entries WHERE timestamp IS NOT NULL AND id IS NOT NULL AND vehicle IS NOT NULL
  QUALIFY 1 = row_number() OVER (PARTITION BY direction, timestamp, id, vehicle
                                 ORDER BY msg_partition, msg_offset, entry_no)
),
a AS (SELECT id, vehicle, timestamp AS arrival_seen, platform AS platformarr, delay_s AS delayarr,
             listed_at AS timearr FROM kept WHERE direction = 'arrival'),
d AS (SELECT id, vehicle, timestamp AS departure_seen, platform AS platformdep, delay_s AS delaydep,
             listed_at AS timedep FROM kept WHERE direction = 'departure'),
taken AS (
  SELECT id, vehicle, arrival_seen, departure_seen,
         abs(date_diff('second', arrival_seen, departure_seen)) AS apart_s
  FROM a JOIN d USING (id, vehicle) WHERE apart_s <= 60
  QUALIFY 1 = row_number() OVER (PARTITION BY id, vehicle, arrival_seen
                                 ORDER BY apart_s, departure_seen DESC)
)
SELECT id, vehicle, arrival_seen, departure_seen, platformarr, platformdep, delayarr, timearr,
       delaydep, timedep
FROM a LEFT JOIN taken USING (id, vehicle, arrival_seen)
FULL JOIN d USING (id, vehicle, departure_seen)
