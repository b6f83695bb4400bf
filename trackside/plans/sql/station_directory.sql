-- uses: directory
FROM directory
