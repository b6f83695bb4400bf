-- uses: entries
SELECT msg_partition, msg_offset, entry_no, timestamp, id, name, locationx, locationy, vehicle,
       platform, other_id AS iddep, other_name AS namedep, other_x AS locationxdep,
       other_y AS locationydep, delay_s AS delaydep, listed_at AS timedep
FROM entries WHERE direction = 'departure'
