-- uses: hops
SELECT from_id, to_id, count(*) AS hops, count(*) FILTER (gain_s > 0) AS lost_time,
       avg(planned_s) AS mean_planned_s, avg(gain_s) AS mean_gain_s,
       list_sort(list(planned_s + gain_s))[(50 * count(*) + 99) // 100] AS p50_actual_s,
       list_sort(list(planned_s + gain_s))[(90 * count(*) + 99) // 100] AS p90_actual_s
FROM hops WHERE gain_s IS NOT NULL GROUP BY from_id, to_id
