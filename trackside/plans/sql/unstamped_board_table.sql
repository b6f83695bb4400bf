-- The table that the messages give, without the two processing stamps.
-- uses: preferred_pairs
FROM preferred_pairs
