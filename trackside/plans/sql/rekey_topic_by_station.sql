-- uses: documents
SELECT msg_partition, msg_offset, id AS key,
       row_number() OVER (PARTITION BY id ORDER BY appended_at, msg_partition, msg_offset)
         AS sequence_no,
       value
FROM documents WHERE id IS NOT NULL
