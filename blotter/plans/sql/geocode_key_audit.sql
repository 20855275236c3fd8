-- Geocode rows, distinct numeric coordinate pairs and whether any pair repeats.
WITH geo AS (
    SELECT CASE WHEN TRY_CAST(lat AS DOUBLE) IS NOT NULL AND TRY_CAST(lon AS DOUBLE) IS NOT NULL
                THEN (TRY_CAST(lat AS DOUBLE), TRY_CAST(lon AS DOUBLE)) END AS k
    FROM geo_points
), per_key AS (
    SELECT k, COUNT(*) AS n FROM geo GROUP BY k
)
SELECT CAST(SUM(n) AS BIGINT) AS row_count, COUNT(*) AS key_count, SUM(n) <> COUNT(*) AS has_duplicates
FROM per_key
