-- Located firearm reports per division and their mean rounded distance to the own station.
WITH reports AS (
    SELECT incident_id, area, weapon_code, reported_at, lat, lon FROM reports_hist
    UNION ALL
    SELECT incident_id, area, weapon_code, reported_at, lat, lon FROM reports_current
), joined AS (
    SELECT r.*, s.division, s.y, s.x
    FROM reports r JOIN police_stations s ON r.area = s.prec
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
), measured AS (
    SELECT *, 2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS km
    FROM (SELECT *, CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END AS a
          FROM (SELECT *, pow(sin((radians(y) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(y)) * pow(sin((radians(x) - radians(lon)) / 2), 2) AS a0 FROM joined))
)
SELECT DIVISION, incidents_total, ((2 * total_metres + incidents_total) // (2 * incidents_total)) / 1000.0 AS AVERAGE_DISTANCE
FROM (
    SELECT division AS DIVISION, COUNT(*) AS incidents_total, SUM(CAST(round(round(km, 3) * 1000) AS BIGINT)) AS total_metres
    FROM measured WHERE weapon_code >= 100 AND weapon_code < 200
    GROUP BY ALL
)
ORDER BY incidents_total DESC, DIVISION
