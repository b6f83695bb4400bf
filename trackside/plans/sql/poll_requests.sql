-- uses: listed
SELECT *, '?id='
          || replace(replace(replace(url_encode(station_id), '%20', '+'), '%2A', '*'), '~', '%7E')
          || '&arrdep=' || direction || '&format=json&alerts=true' AS url
FROM (SELECT *, unnest(['arrival', 'departure']) AS direction FROM listed)
