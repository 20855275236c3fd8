-- Three busiest months of each report year, ties to the earlier month.
WITH reports AS (
    SELECT reported_at FROM reports_hist
    UNION ALL
    SELECT reported_at FROM reports_current
), monthly AS (
    SELECT CAST(year(ts) AS INTEGER) AS y, CAST(month(ts) AS INTEGER) AS m, COUNT(*) AS n
    FROM (SELECT CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END AS ts FROM reports)
    GROUP BY ALL
), ranked AS (
    SELECT y, m, n, CAST(ROW_NUMBER() OVER (PARTITION BY y ORDER BY n DESC, m ASC) AS INTEGER) AS r
    FROM monthly
)
SELECT y AS CRIME_YEAR, m AS CRIME_MONTH, n AS "count", r AS counter
FROM ranked WHERE r <= 3
ORDER BY CRIME_YEAR NULLS FIRST, counter
