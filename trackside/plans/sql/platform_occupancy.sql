-- uses: stays
WITH seconds AS (
  SELECT id, regexp_replace(upper(trim(platform, ' ')), '^0+([0-9])', '\1') AS platform,
         vehicle, timearr,
         unnest(range(epoch(occupied_from)::BIGINT, epoch(occupied_to)::BIGINT)) AS second_no
  FROM stays
)
SELECT id, platform, to_timestamp(floor(second_no / 3600) * 3600) AS hour_start,
       count(DISTINCT second_no) AS occupied_s, count(DISTINCT (vehicle, timearr)) AS stays,
       max(present) AS most_at_once
FROM (SELECT *, count(*) OVER (PARTITION BY id, platform, second_no) AS present FROM seconds)
GROUP BY ALL
