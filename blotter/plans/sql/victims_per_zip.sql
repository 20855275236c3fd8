-- 2015 victims per ZIP code with its income.
WITH reports AS (
    SELECT reported_at, descent, lat, lon FROM reports_hist
    UNION ALL
    SELECT reported_at, descent, lat, lon FROM reports_current
), victims AS (
    SELECT descent, lat, lon FROM reports
    WHERE descent IS NOT NULL AND year(CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END) = 2015
), income AS (
    SELECT zip_code, TRY_CAST(regexp_extract(trim(replace(replace(median_income, '$', ''), ',', '')), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS income FROM zip_income
), geo AS (
    SELECT TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, CASE WHEN regexp_full_match(zip_code, '[0-9]+') THEN TRY_CAST(zip_code AS INTEGER) END AS zip_code FROM geo_points
)
SELECT i.zip_code, i.income, COUNT(*) AS victims
FROM victims v
JOIN geo g ON v.lat = g.lat AND v.lon = g.lon
JOIN income i ON g.zip_code = i.zip_code
GROUP BY ALL
