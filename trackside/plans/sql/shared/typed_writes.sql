WITH typed AS (
  SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^(location|timearr|timedep)')),
         try_cast(regexp_extract(COLUMNS('^location'), '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1)
                  AS FLOAT),
         try_strptime(regexp_extract(COLUMNS('^time(arr|dep)'),
                                     '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') || '+00',
                      '%Y-%m-%d %H:%M:%S%z')
  FROM board_writes
)
SELECT batch_id, loaded_at, timestamp, id, name, locationx, locationy, vehicle, platform,
       idarr, namearr, locationxarr, locationyarr, delayarr, timearr,
       iddep, namedep, locationxdep, locationydep, delaydep, timedep, loaded_at_df,
       CASE WHEN timestamp IS NULL THEN 'null_timestamp' WHEN id IS NULL THEN 'null_id'
            WHEN vehicle IS NULL THEN 'null_vehicle' END AS reject_reason
FROM typed
