-- uses: history_after_writes
FROM history_after_writes
