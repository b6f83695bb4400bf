SELECT list_format, poller_id, station_id, count(*) AS times_listed
FROM station_list, (VALUES ('json'), ('csv')) forms(list_format)
WHERE station_id != ''
GROUP BY ALL
