-- Every located report with an own station, its nearest station and both distances.
WITH reports AS (
    SELECT incident_id, area, lat, lon FROM reports_hist
    UNION ALL
    SELECT incident_id, area, lat, lon FROM reports_current
), own AS (
    SELECT row_number() OVER () AS rid, r.incident_id, r.area, r.lat, r.lon, s.division, s.y AS own_y, s.x AS own_x
    FROM reports r JOIN police_stations s ON r.area = s.prec
    WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL AND r.lat <> 0 AND r.lon <> 0
), pairs AS (
    SELECT o.rid, s.prec, s.y, s.x, o.lat, o.lon FROM own o CROSS JOIN police_stations s
    WHERE s.y IS NOT NULL AND s.x IS NOT NULL AND s.prec IS NOT NULL
), measured AS (
    SELECT rid, prec, 2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS km
    FROM (SELECT *, CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END AS a
          FROM (SELECT *, pow(sin((radians(y) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(y)) * pow(sin((radians(x) - radians(lon)) / 2), 2) AS a0 FROM pairs))
), nearest AS (
    SELECT rid, arg_min(prec, (km, prec)) AS prec, min(km) AS km FROM measured GROUP BY rid
), own_measured AS (
    SELECT *, 2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS own_km_raw
    FROM (SELECT *, CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END AS a
          FROM (SELECT *, pow(sin((radians(own_y) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(own_y)) * pow(sin((radians(own_x) - radians(lon)) / 2), 2) AS a0 FROM own))
)
SELECT o.incident_id, o.area, o.division, n.prec AS nearest_prec, d.division AS nearest_division,
       round(o.own_km_raw, 3) AS own_km, round(n.km, 3) AS nearest_km
FROM own_measured o
LEFT JOIN nearest n ON o.rid = n.rid
LEFT JOIN police_stations d ON n.prec = d.prec
