-- 2015 victims per stored descent, summed over that descent's three extreme incomes (income ASC NULLS FIRST).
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
), joined AS (
    SELECT v.descent, i.income
    FROM victims v
    JOIN geo g ON v.lat = g.lat AND v.lon = g.lon
    JOIN income i ON g.zip_code = i.zip_code
), per_income AS (
    SELECT descent, income, COUNT(*) AS n FROM joined GROUP BY ALL
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY descent ORDER BY income ASC NULLS FIRST) AS r FROM per_income
)
SELECT CASE descent WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese' WHEN 'D' THEN 'Cambodian' WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian' WHEN 'H' THEN 'Hispanic/Latin/Mexican' WHEN 'I' THEN 'American Indian/Alaskan Native' WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian' WHEN 'O' THEN 'Other' WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan' WHEN 'U' THEN 'Hawaiian' WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'X' THEN 'Unknown' WHEN 'Z' THEN 'Asian Indian' ELSE 'Missing Descent' END AS Victim_Descent_Detailed, CAST(SUM(n) AS BIGINT) AS Total_Victims
FROM ranked WHERE r <= 3
GROUP BY descent
ORDER BY Total_Victims DESC
