-- uses: history_after_writes
SELECT timezone('UTC', timearr)::DATE AS service_date, id, count(*) AS arrivals,
       count(*) FILTER (delayarr >= 300) AS late, sum(delayarr)::BIGINT AS delay_sum_s
FROM (FROM history_after_writes WHERE timearr IS NOT NULL
      QUALIFY timestamp = max(timestamp) OVER (PARTITION BY id, vehicle, timearr))
WHERE delayarr IS NOT NULL GROUP BY ALL
