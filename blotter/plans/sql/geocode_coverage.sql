-- Located reports per area and those whose coordinates are in the geocode table.
WITH reports AS (
    SELECT area, lat, lon FROM reports_hist
    UNION ALL
    SELECT area, lat, lon FROM reports_current
), known AS (
    SELECT DISTINCT TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon FROM geo_points
)
SELECT area, COUNT(*) AS located,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM known k WHERE k.lat = r.lat AND k.lon = r.lon)) AS matched
FROM reports r
WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
GROUP BY ALL
