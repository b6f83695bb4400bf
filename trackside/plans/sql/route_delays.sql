WITH routed_calls AS (
  FROM board_history
  WHERE idarr IS NOT NULL AND iddep IS NOT NULL AND timearr IS NOT NULL AND delayarr IS NOT NULL
  QUALIFY timestamp = max(timestamp) OVER (PARTITION BY id, vehicle, timearr)
)
SELECT *, rank() OVER (ORDER BY lost_s DESC) AS rank_no
FROM (SELECT idarr, iddep, count(*) AS calls, count(DISTINCT vehicle) AS vehicles,
             count(DISTINCT id) AS stations, count(*) FILTER (delayarr >= 300) AS late,
             avg(delayarr) AS mean_delay_s, sum(greatest(delayarr, 0))::BIGINT AS lost_s
      FROM routed_calls GROUP BY ALL)
