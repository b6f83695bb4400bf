-- uses: entries
SELECT DISTINCT id, vehicle, direction, listed_at,
       strftime(timezone('Europe/Paris', listed_at), '%Y-%m-%d %H:%M:%S') AS listed_local,
       date_diff('second', timezone('UTC', listed_at), timezone('Europe/Paris', listed_at))::INT
         AS utc_offset_s
FROM entries WHERE id IS NOT NULL AND vehicle IS NOT NULL AND listed_at IS NOT NULL
