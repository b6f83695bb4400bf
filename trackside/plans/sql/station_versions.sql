-- uses: versions
FROM versions
