-- uses: stop_events
SELECT *, row_number() OVER (PARTITION BY vehicle ORDER BY listed_at, direction, id) AS place
FROM stop_events
