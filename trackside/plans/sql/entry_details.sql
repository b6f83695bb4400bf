-- uses: entries
SELECT msg_partition, msg_offset, direction, entry_no, timestamp, id, vehicle, listed_at,
       element ->> '$.vehicleinfo.type' AS train_type,
       element ->> '$.vehicleinfo.number' AS train_number,
       element ->> '$.vehicleinfo.shortname' AS short_name,
       element ->> '$.vehicleinfo."@id"' AS vehicle_uri,
       element ->> '$.departureConnection' AS connection_uri,
       CASE element ->> '$.canceled' WHEN '1' THEN true WHEN '0' THEN false END AS canceled,
       CASE element ->> '$.left' WHEN '1' THEN true WHEN '0' THEN false END AS has_left,
       CASE element ->> '$.isExtra' WHEN '1' THEN true WHEN '0' THEN false END AS is_extra,
       CASE element ->> '$.platforminfo.normal' WHEN '1' THEN true WHEN '0' THEN false END
         AS usual_platform
FROM entries
