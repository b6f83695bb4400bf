SELECT DISTINCT poller_id, station_id FROM station_list WHERE station_id <> ''
