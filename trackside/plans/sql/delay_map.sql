-- uses: final_arrivals
SELECT service_date, floor(locationx * 8)::INT AS cell_x, floor(locationy * 8)::INT AS cell_y,
       count(DISTINCT id) AS stations, count(*) AS arrivals,
       count(*) FILTER (delayarr >= 300) AS late, avg(delayarr) AS mean_delay_s
FROM final_arrivals
WHERE abs(locationx) <= 180 AND abs(locationy) <= 90 AND NOT (locationx = 0 AND locationy = 0)
GROUP BY ALL
