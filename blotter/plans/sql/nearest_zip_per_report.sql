-- Every located report with the ZIP of the nearest geocoded point, by comparing each place with all points.
WITH reports AS (
    SELECT incident_id, lat, lon FROM reports_hist UNION ALL SELECT incident_id, lat, lon FROM reports_current
), located AS (
    SELECT * FROM reports WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
), points AS (
    SELECT try_cast(lat AS DOUBLE) AS y, try_cast(lon AS DOUBLE) AS x, try_cast(zip_code AS INT) AS zip_code
    FROM geo_points WHERE regexp_full_match(zip_code, '[0-9]+') AND try_cast(zip_code AS INT) > 0
      AND try_cast(lat AS DOUBLE) IS NOT NULL AND try_cast(lon AS DOUBLE) IS NOT NULL
), pairs AS (
    SELECT lat, lon, zip_code, pow(sin((radians(y) - radians(lat)) / 2), 2)
                               + cos(radians(lat)) * cos(radians(y)) * pow(sin((radians(x) - radians(lon)) / 2), 2) AS a
    FROM (SELECT DISTINCT lat, lon FROM located), points
), nearest AS (
    SELECT lat, lon, min((round(2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)), 3), -zip_code)) AS best FROM pairs GROUP BY lat, lon
)
SELECT incident_id, (-best[2])::INT AS zip_code, best[1] AS distance_km FROM located LEFT JOIN nearest USING (lat, lon)
