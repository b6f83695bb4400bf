-- uses: final_arrivals
WITH gaps AS (
  SELECT *, epoch(timearr) - epoch(lag(timearr) OVER (PARTITION BY id ORDER BY timearr)) AS gap_s
  FROM final_arrivals WHERE delayarr >= 300
)
SELECT id, min(timearr) AS started_at, max(timearr) AS ended_at, count(*) AS arrivals,
       count(DISTINCT vehicle) AS vehicles, sum(delayarr)::BIGINT AS delay_sum_s,
       max(delayarr) AS max_delay_s
FROM (SELECT *, count(*) FILTER (gap_s > 900) OVER (PARTITION BY id ORDER BY timearr) AS episode
      FROM gaps)
GROUP BY id, episode HAVING arrivals >= 3
