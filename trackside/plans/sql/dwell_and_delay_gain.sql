-- uses: complete_calls
SELECT id, count(*) AS calls, count(*) FILTER (gain_s > 0) AS lost_time,
       count(*) FILTER (gain_s < 0) AS recovered, avg(planned_s) AS mean_planned_s,
       avg(planned_s + gain_s) AS mean_actual_s, avg(gain_s) AS mean_gain_s,
       max(planned_s + gain_s) AS max_actual_s
FROM (SELECT id, date_diff('second', timearr, timedep) AS planned_s,
             delaydep::BIGINT - delayarr AS gain_s FROM complete_calls)
WHERE planned_s BETWEEN 0 AND 3600 GROUP BY id
