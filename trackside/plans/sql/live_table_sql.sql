-- uses: typed_writes
WITH moments AS (
  SELECT unnest(['before', 'midway', 'after']) AS reading,
         unnest([NULL, quantile_disc(DISTINCT batch_id, 0.5), max(batch_id)]) AS last_batch
  FROM board_writes
),
offered AS (
  FROM board_history UNION ALL BY NAME FROM typed_writes WHERE reject_reason IS NULL
),
shown AS (
  FROM offered JOIN moments ON batch_id IS NULL OR batch_id <= last_batch
  QUALIFY 1 = row_number() OVER (
    PARTITION BY reading, timestamp, id, vehicle
    ORDER BY batch_id DESC, timearr IS NULL, timedep IS NULL, name DESC, locationx DESC,
             locationy DESC, platform DESC, idarr DESC, namearr DESC, locationxarr DESC,
             locationyarr DESC, delayarr DESC, timearr DESC, iddep DESC, namedep DESC,
             locationxdep DESC, locationydep DESC, delaydep DESC)
)
SELECT reading, id, count(*) AS observations,
       count(*) FILTER (timearr IS NOT NULL AND timedep IS NOT NULL) AS paired,
       coalesce(sum(delayarr), 0)::BIGINT AS delayarr_sum_s,
       coalesce(sum(delaydep), 0)::BIGINT AS delaydep_sum_s, max(timestamp) AS last_seen
FROM shown
GROUP BY ALL
