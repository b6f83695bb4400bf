-- uses: attempts
SELECT * EXCLUDE (times), times[(50 * len(times) + 99) // 100] AS p50_ms,
       times[(95 * len(times) + 99) // 100] AS p95_ms
FROM (SELECT cycle_no, direction, count(*) AS attempts,
             count(*) FILTER (outcome = 'timeout') AS timeouts,
             count(*) FILTER (outcome = 'transport') AS transport_errors,
             count(*) FILTER (outcome = 'http') AS http_errors,
             count(*) FILTER (outcome = 'bad_body') AS bad_bodies,
             count(*) FILTER (outcome = 'ok') AS successes,
             list_sort(list(elapsed_ms) FILTER (outcome = 'ok' AND elapsed_ms IS NOT NULL)) AS times
      FROM attempts GROUP BY cycle_no, direction)
