-- uses: winning_writes
FROM winning_writes
