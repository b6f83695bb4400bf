-- uses: stays
SELECT a.*, count(*) - 1 AS conflicts
FROM stays a JOIN stays b
  ON a.id = b.id AND a.platform = b.platform
 AND a.occupied_from < b.occupied_to AND b.occupied_from < a.occupied_to
GROUP BY ALL HAVING conflicts > 0
