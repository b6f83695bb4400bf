-- uses: attempts
WITH served AS (
  SELECT *, try_cast(regexp_extract(try_cast(body AS JSON) ->> '$.timestamp',
                                    '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS epoch_s
  FROM attempts WHERE outcome = 'ok'
)
SELECT poller_id, station_id, direction, make_timestamptz(epoch_s * 1000000) AS snapshot_at,
       count(DISTINCT cycle_no) AS cycles, min(cycle_no) AS first_cycle,
       max(cycle_no) AS last_cycle, 60 * last_cycle - epoch_s AS age_s
FROM served WHERE epoch_s BETWEEN 0 AND 253402300799
GROUP BY poller_id, station_id, direction, epoch_s HAVING cycles >= 2
