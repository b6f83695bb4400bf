-- uses: final_arrivals
WITH late_dates AS (
  SELECT vehicle, service_date, max(delayarr) AS worst_s FROM final_arrivals
  GROUP BY ALL HAVING worst_s >= 300
)
SELECT vehicle, min(service_date) AS first_date, max(service_date) AS last_date,
       count(*)::INT AS late_days, max(worst_s) AS max_delay_s, avg(worst_s) AS mean_worst_s
FROM (SELECT *, service_date - (rank() OVER (PARTITION BY vehicle ORDER BY service_date))::INT
                AS streak
      FROM late_dates)
GROUP BY vehicle, streak HAVING late_days >= 3
