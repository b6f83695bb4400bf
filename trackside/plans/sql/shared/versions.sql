WITH daily AS (
  SELECT id, timezone('UTC', timestamp)::DATE AS valid_from, name, locationx, locationy,
         count(*) AS uses
  FROM board_history WHERE name IS NOT NULL AND locationx IS NOT NULL AND locationy IS NOT NULL
  GROUP BY ALL
),
usual AS (
  FROM daily QUALIFY 1 = row_number() OVER (PARTITION BY id, valid_from
                                            ORDER BY uses DESC, name, locationx, locationy)
),
changes AS (
  FROM usual
  QUALIFY (name, locationx, locationy) IS DISTINCT FROM
          lag((name, locationx, locationy)) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id, (row_number() OVER versions)::INT AS version_no, name, locationx, locationy, valid_from,
       lead(valid_from) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY id ORDER BY valid_from)
