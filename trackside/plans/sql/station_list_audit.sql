-- uses: directory
WITH typed_in AS (
  SELECT poller_id, station_id, count(*) AS entries,
         nullif(lower(trim(station_id, ' ')), '') AS spelling
  FROM station_list GROUP BY poller_id, station_id
),
compared AS (
  SELECT poller_id, station_id, entries, spelling,
         coalesce(bool_or(id = station_id), false) AS is_known,
         bool_or(lower(trim(id, ' ')) = spelling) AS is_like_id, count(id) AS fitting,
         min(id) AS fitting_id
  FROM typed_in LEFT JOIN directory ON spelling IN (lower(trim(id, ' ')), lower(trim(name, ' ')))
  GROUP BY poller_id, station_id, entries, spelling
)
SELECT poller_id, station_id, entries,
       CASE WHEN spelling IS NULL THEN 'blank'
            WHEN is_known THEN CASE WHEN entries > 1 THEN 'repeated' END
            WHEN is_like_id THEN 'misspelled_id'
            WHEN fitting > 0 THEN 'name_for_id' ELSE 'unknown' END AS finding,
       CASE WHEN NOT is_known AND fitting = 1 THEN fitting_id END AS suggested_id
FROM compared WHERE finding IS NOT NULL
