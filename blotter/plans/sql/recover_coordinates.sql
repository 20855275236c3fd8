-- Reports without usable coordinates, with the most frequent place of their address.
WITH reports AS (
    SELECT incident_id, regexp_replace(trim(location), ' {2,}', ' ', 'g') AS address, lat, lon,
           coalesce(lat <> 0 AND lon <> 0, false) AS located
    FROM (SELECT incident_id, location, lat, lon FROM reports_hist UNION ALL SELECT incident_id, location, lat, lon FROM reports_current)
), places AS (
    SELECT address, lat, lon, count(*) AS support FROM reports WHERE located AND address IS NOT NULL GROUP BY ALL
), best AS (
    SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY address ORDER BY support DESC, lat, lon) = 1
)
SELECT r.incident_id, b.lat, b.lon, coalesce(b.support, 0) AS support
FROM reports r LEFT JOIN best b USING (address) WHERE NOT r.located
