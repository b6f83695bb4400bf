-- uses: final_arrivals
SELECT service_date,
       (row_number() OVER (PARTITION BY service_date ORDER BY delayarr DESC, vehicle))::INT AS rank_no,
       vehicle, id, timearr, delayarr
FROM (FROM final_arrivals
      QUALIFY 1 = row_number() OVER (PARTITION BY service_date, vehicle
                                     ORDER BY delayarr DESC, timearr, id))
WHERE delayarr > 0 QUALIFY rank_no <= 10
