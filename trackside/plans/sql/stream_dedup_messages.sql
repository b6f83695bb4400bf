-- uses: documents
SELECT DISTINCT sha256(value) AS digest, octet_length(value)::INT AS value_bytes, timestamp, id
FROM documents WHERE timestamp IS NOT NULL
