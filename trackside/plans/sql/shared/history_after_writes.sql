-- uses: winning_writes
SELECT * EXCLUDE (writes, side_lost) FROM winning_writes
UNION ALL BY NAME
FROM board_history ANTI JOIN winning_writes USING (timestamp, id, vehicle)
