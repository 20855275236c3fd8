-- Reports per (report year, area).
WITH reports AS (
    SELECT area, reported_at FROM reports_hist
    UNION ALL
    SELECT area, reported_at FROM reports_current
)
SELECT CAST(year(ts) AS INTEGER) AS "year", area, COUNT(*) AS reports
FROM (SELECT area, CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END AS ts FROM reports)
GROUP BY ALL
