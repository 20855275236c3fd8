-- Every matching (report, geocode row, income row) by exact coordinates.
WITH reports AS (
    SELECT incident_id, lat, lon FROM reports_hist
    UNION ALL
    SELECT incident_id, lat, lon FROM reports_current
), income AS (
    SELECT zip_code, TRY_CAST(regexp_extract(trim(replace(replace(median_income, '$', ''), ',', '')), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS income FROM zip_income
), geo AS (
    SELECT TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, CASE WHEN regexp_full_match(zip_code, '[0-9]+') THEN TRY_CAST(zip_code AS INTEGER) END AS zip_code FROM geo_points
)
SELECT r.incident_id, r.lat, r.lon, i.zip_code, i.income
FROM reports r
JOIN geo g ON r.lat = g.lat AND r.lon = g.lon
JOIN income i ON g.zip_code = i.zip_code
