-- uses: typed_writes
FROM typed_writes
