-- uses: typed_writes
SELECT * EXCLUDE (batch_id, reject_reason), batch_id, count(*) OVER same_key AS writes,
       (timearr IS NULL AND count(timearr) OVER same_key > 0)
         OR (timedep IS NULL AND count(timedep) OVER same_key > 0) AS side_lost
FROM typed_writes WHERE reject_reason IS NULL
WINDOW same_key AS (PARTITION BY timestamp, id, vehicle)
QUALIFY 1 = row_number() OVER (
  PARTITION BY timestamp, id, vehicle
  ORDER BY batch_id DESC, timearr IS NULL, timedep IS NULL, name DESC, locationx DESC,
           locationy DESC, platform DESC, idarr DESC, namearr DESC, locationxarr DESC,
           locationyarr DESC, delayarr DESC, timearr DESC, iddep DESC, namedep DESC,
           locationxdep DESC, locationydep DESC, delaydep DESC, timedep DESC, loaded_at DESC,
           loaded_at_df DESC)
