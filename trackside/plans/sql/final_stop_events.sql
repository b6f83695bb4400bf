-- uses: stop_events
FROM stop_events
