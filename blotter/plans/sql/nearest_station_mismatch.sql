-- Located reports per own-station division and those nearer to another station.
WITH reports AS (
    SELECT area, lat, lon FROM reports_hist
    UNION ALL
    SELECT area, lat, lon FROM reports_current
), own AS (
    SELECT row_number() OVER () AS rid, r.area, r.lat, r.lon, s.division
    FROM reports r JOIN police_stations s ON r.area = s.prec
    WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL AND r.lat <> 0 AND r.lon <> 0
), pairs AS (
    SELECT o.rid, s.prec, s.y, s.x, o.lat, o.lon FROM own o CROSS JOIN police_stations s
), measured AS (
    SELECT rid, prec, 2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS km
    FROM (SELECT *, CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END AS a
          FROM (SELECT *, pow(sin((radians(y) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(y)) * pow(sin((radians(x) - radians(lon)) / 2), 2) AS a0 FROM pairs))
), nearest AS (
    SELECT rid, arg_min(prec, (km, prec)) AS prec FROM measured GROUP BY rid
)
SELECT o.division, COUNT(*) AS located, COUNT(*) FILTER (WHERE n.prec IS DISTINCT FROM o.area) AS mismatched
FROM own o JOIN nearest n ON o.rid = n.rid
GROUP BY ALL
