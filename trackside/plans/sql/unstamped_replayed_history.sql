-- The history after a replay of the messages, without the two processing stamps.
-- uses: preferred_pairs
SELECT r.*, CASE WHEN h.id IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM preferred_pairs r LEFT JOIN board_history h USING (timestamp, id, vehicle)
UNION ALL BY NAME
SELECT * EXCLUDE (loaded_at, loaded_at_df), 'kept' AS action
FROM board_history ANTI JOIN preferred_pairs USING (timestamp, id, vehicle)
