-- uses: sightings
SELECT id, vehicle, direction, listed_at, timestamp AS changed_at,
       lag(timestamp) OVER same_stop AS previous_at, lag(delay_s) OVER same_stop AS old_delay_s,
       delay_s AS new_delay_s, delay_s::BIGINT - old_delay_s AS change_s
FROM sightings WHERE delay_s IS NOT NULL
WINDOW same_stop AS (PARTITION BY id, vehicle, direction, listed_at ORDER BY timestamp)
QUALIFY old_delay_s <> new_delay_s
