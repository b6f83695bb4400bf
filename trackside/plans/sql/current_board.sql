WITH newest AS (
  FROM board_history
  QUALIFY timestamp >= date_trunc('minute', max(timestamp) OVER (PARTITION BY id))
),
lines AS (
  SELECT id, vehicle, max(timestamp) AS seen_at, last(platform ORDER BY timestamp) AS platform,
         last({idarr: idarr, delayarr: delayarr, timearr: timearr} ORDER BY timestamp)
           FILTER (timearr IS NOT NULL) AS a,
         last({iddep: iddep, delaydep: delaydep, timedep: timedep} ORDER BY timestamp)
           FILTER (timedep IS NOT NULL) AS d
  FROM newest GROUP BY id, vehicle
),
timed AS (
  SELECT *, coalesce(d.timedep + to_seconds(coalesce(d.delaydep, 0)),
                     a.timearr + to_seconds(coalesce(a.delayarr, 0))) AS expected_at
  FROM lines
)
SELECT id, vehicle, (row_number() OVER (PARTITION BY id ORDER BY expected_at, vehicle))::INT AS line_no,
       seen_at, platform, a.*, d.*, expected_at
FROM timed
