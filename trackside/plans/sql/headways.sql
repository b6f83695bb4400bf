-- uses: final_departures
SELECT *, 2 * actual_gap_s < planned_gap_s AS bunched, planned_gap_s < 0 AS overtaken
FROM (SELECT id, vehicle, timedep, iddep, lag(vehicle) OVER same_way AS previous_vehicle,
             (epoch(timedep) + delaydep - lag(epoch(timedep) + delaydep) OVER same_way)::BIGINT
               AS actual_gap_s,
             date_diff('second', lag(timedep) OVER same_way, timedep) AS planned_gap_s
      FROM final_departures WHERE delaydep IS NOT NULL AND iddep IS NOT NULL
      WINDOW same_way AS (PARTITION BY id, iddep ORDER BY epoch(timedep) + delaydep, timedep, vehicle))
WHERE actual_gap_s <= 3600
