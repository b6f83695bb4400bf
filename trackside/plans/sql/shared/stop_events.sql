-- uses: sightings
SELECT id, vehicle, direction, listed_at, count(*) OVER so_far AS sightings,
       first(timestamp) OVER so_far AS first_seen, timestamp AS last_seen, delay_s, platform,
       other_id, first_value(delay_s) OVER so_far AS first_delay_s,
       max(delay_s) OVER so_far AS max_delay_s, listed_at + to_seconds(delay_s) AS actual_at
FROM sightings
WINDOW so_far AS (PARTITION BY id, vehicle, direction, listed_at ORDER BY timestamp)
QUALIFY lead(timestamp) OVER so_far IS NULL
