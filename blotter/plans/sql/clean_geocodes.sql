-- Geocode rows with numeric coordinates and digit-only ZIPs.
SELECT TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, CASE WHEN regexp_full_match(zip_code, '[0-9]+') THEN TRY_CAST(zip_code AS INTEGER) END AS zip_code FROM geo_points
