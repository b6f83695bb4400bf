-- uses: entries
SELECT alert ->> '$.header' AS header, coalesce(alert ->> '$.description', '') AS description,
       count(*) AS mentions, count(DISTINCT id) AS stations, count(DISTINCT vehicle) AS vehicles,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM (SELECT *, unnest(json_extract(element, '$.alerts.alert[*]')) AS alert FROM entries)
WHERE header IS NOT NULL GROUP BY ALL
