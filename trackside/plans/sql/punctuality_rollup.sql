-- uses: final_arrivals
SELECT service_date, train_type, id, count(*) AS arrivals, count(DISTINCT vehicle) AS vehicles,
       count(*) FILTER (delayarr >= 300) AS late, 1 - late / arrivals AS punctuality,
       avg(delayarr) AS mean_delay_s
FROM (SELECT *, coalesce(nullif(upper(regexp_extract(trim(vehicle, ' '), '([A-Za-z]+)[0-9]+$', 1)),
                                ''), 'UNKNOWN') AS train_type
      FROM final_arrivals)
GROUP BY CUBE (service_date, train_type, id) HAVING count(*) > 0
