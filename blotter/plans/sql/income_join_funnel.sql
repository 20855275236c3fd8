-- Row counts of the income-by-descent job's inputs, filters and join.
WITH reports AS (
    SELECT reported_at, descent, lat, lon FROM reports_hist
    UNION ALL
    SELECT reported_at, descent, lat, lon FROM reports_current
), dated AS (
    SELECT year(CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END) AS y, descent, lat, lon FROM reports
), income AS (
    SELECT zip_code, TRY_CAST(regexp_extract(trim(replace(replace(median_income, '$', ''), ',', '')), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS income FROM zip_income
), geo AS (
    SELECT TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon, CASE WHEN regexp_full_match(zip_code, '[0-9]+') THEN TRY_CAST(zip_code AS INTEGER) END AS zip_code FROM geo_points
)
SELECT 'income' AS step, (SELECT COUNT(*) FROM zip_income) AS row_count
UNION ALL SELECT 'geocodes', (SELECT COUNT(*) FROM geo_points)
UNION ALL SELECT 'reports', (SELECT COUNT(*) FROM reports)
UNION ALL SELECT 'year_2015', (SELECT COUNT(*) FROM dated WHERE y = 2015)
UNION ALL SELECT 'with_descent', (SELECT COUNT(*) FROM dated WHERE y = 2015 AND descent IS NOT NULL)
UNION ALL SELECT 'joined', (
    SELECT COUNT(*) FROM dated d
    JOIN geo g ON d.lat = g.lat AND d.lon = g.lon
    JOIN income i ON g.zip_code = i.zip_code
    WHERE d.y = 2015 AND d.descent IS NOT NULL)
