-- uses: final_departures
SELECT d.id, d.vehicle, d.timedep, d.timestamp AS last_seen, s.timestamp AS absent_at,
       d.timedep + to_seconds(coalesce(d.delaydep, 0)) AS expected_at
FROM final_departures d
ASOF JOIN (SELECT DISTINCT id, timestamp FROM board_history) s
  ON s.id = d.id AND d.timestamp + INTERVAL 60 SECOND < s.timestamp
WHERE absent_at + INTERVAL 120 SECOND <= expected_at
