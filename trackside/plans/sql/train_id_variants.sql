SELECT vehicle, first(vehicle) OVER most_frequent_first AS usual_vehicle, count(*) AS observations,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM board_history GROUP BY vehicle
WINDOW most_frequent_first AS (
  PARTITION BY lower(trim(vehicle, ' ')) ORDER BY count(*) DESC, vehicle)
QUALIFY vehicle <> usual_vehicle
