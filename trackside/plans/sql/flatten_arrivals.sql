-- uses: entries
SELECT msg_partition, msg_offset, entry_no, timestamp, id, name, locationx, locationy, vehicle,
       platform, other_id AS idarr, other_name AS namearr, other_x AS locationxarr,
       other_y AS locationyarr, delay_s AS delayarr, listed_at AS timearr
FROM entries WHERE direction = 'arrival'
