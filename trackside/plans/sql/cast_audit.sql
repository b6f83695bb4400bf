-- uses: entries
WITH fields AS (
  SELECT direction, 'timestamp' AS field_name, timestamp_text AS text, timestamp IS NULL AS lost
  FROM entries
  UNION ALL SELECT direction, 'delay', element ->> '$.delay', delay_s IS NULL FROM entries
  UNION ALL SELECT direction, 'time', element ->> '$.time', listed_at IS NULL FROM entries
)
SELECT direction, field_name,
       CASE WHEN text IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN 'not_a_number'
            WHEN lost THEN 'out_of_range' WHEN contains(text, '.') THEN 'cut'
            ELSE 'ok' END AS verdict,
       count(*) AS entries, min(text) AS example
FROM fields GROUP BY ALL
