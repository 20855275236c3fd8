-- Numeric coordinate pairs with two or more ZIP texts (NULL counted as a value).
WITH geo AS (
    SELECT TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, zip_code FROM geo_points
), per_pair AS (
    SELECT lat, lon,
           COUNT(DISTINCT zip_code) + MAX(CASE WHEN zip_code IS NULL THEN 1 ELSE 0 END) AS zip_values,
           COUNT(*) AS "rows"
    FROM geo WHERE lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY ALL
)
SELECT lat, lon, CAST(zip_values AS BIGINT) AS zip_values, "rows" FROM per_pair WHERE zip_values >= 2
