-- uses: entries, final_arrivals
WITH baseline AS (
  SELECT id, list_sort(list(delayarr))[(95 * count(*) + 99) // 100] AS usual_delay_s
  FROM final_arrivals GROUP BY id
)
SELECT id, vehicle, listed_at AS timearr, usual_delay_s, min(timestamp) AS first_flagged,
       max(delay_s) AS max_delay_s
FROM entries JOIN baseline USING (id)
WHERE direction = 'arrival' AND timestamp IS NOT NULL AND vehicle IS NOT NULL
  AND listed_at IS NOT NULL AND delay_s > usual_delay_s
GROUP BY ALL
