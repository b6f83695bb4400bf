-- uses: pairs
FROM pairs
