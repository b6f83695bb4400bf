-- uses: preferred_pairs
WITH stored_rows AS (
  FROM board_history
  WHERE timestamp BETWEEN (SELECT min(timestamp) FROM preferred_pairs)
                      AND (SELECT max(timestamp) FROM preferred_pairs)
),
compared AS (
  SELECT timestamp, id, vehicle,
         CASE WHEN s.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'unexplained'
              ELSE 'differs' END AS finding,
         list_where(['platform', 'idarr', 'delayarr', 'timearr', 'iddep', 'delaydep', 'timedep'],
                    [e.platform IS DISTINCT FROM s.platform, e.idarr IS DISTINCT FROM s.idarr,
                     e.delayarr IS DISTINCT FROM s.delayarr, e.timearr IS DISTINCT FROM s.timearr,
                     e.iddep IS DISTINCT FROM s.iddep, e.delaydep IS DISTINCT FROM s.delaydep,
                     e.timedep IS DISTINCT FROM s.timedep]) AS unequal
  FROM preferred_pairs e FULL JOIN stored_rows s USING (timestamp, id, vehicle)
)
SELECT * EXCLUDE (unequal), CASE WHEN finding = 'differs' THEN unequal ELSE [] END AS differing
FROM compared WHERE finding <> 'differs' OR len(unequal) > 0
