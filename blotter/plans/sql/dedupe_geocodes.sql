-- One row per numeric coordinate pair with its largest ZIP.
WITH geo AS (
    SELECT TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, CASE WHEN regexp_full_match(zip_code, '[0-9]+') THEN TRY_CAST(zip_code AS INTEGER) END AS zip_code FROM geo_points
)
SELECT lat, lon, MAX(zip_code) AS zip_code FROM geo
WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY ALL
