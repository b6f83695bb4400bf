-- uses: attempts
WITH first_successes AS (
  SELECT *, try_cast(regexp_extract(try(body ->> '$.timestamp'),
                                    '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS epoch_s
  FROM attempts WHERE outcome = 'ok'
  QUALIFY response_id = min(response_id) OVER (
    PARTITION BY poller_id, cycle_no, station_id, direction)
),
timed AS (FROM first_successes WHERE epoch_s BETWEEN 0 AND 253402300799)
SELECT poller_id, station_id, count(*) AS polls,
       count(*) FILTER (a.epoch_s // 60 <> d.epoch_s // 60) AS split,
       avg(abs(a.epoch_s - d.epoch_s)) AS mean_apart_s,
       max(abs(a.epoch_s - d.epoch_s)) AS max_apart_s
FROM timed a JOIN timed d USING (poller_id, cycle_no, station_id)
WHERE a.direction = 'arrival' AND d.direction = 'departure'
GROUP BY poller_id, station_id
