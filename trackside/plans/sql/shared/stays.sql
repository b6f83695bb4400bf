-- uses: complete_calls
SELECT id, vehicle, timearr, platform, timearr + to_seconds(delayarr) AS occupied_from,
       timedep + to_seconds(delaydep) AS occupied_to
FROM complete_calls
WHERE platform NOT IN ('', '?') AND epoch(occupied_to) - epoch(occupied_from) BETWEEN 1 AND 3600
