-- Reports per (year, month) of report date; undated reports form one NULL row.
WITH reports AS (
    SELECT reported_at FROM reports_hist
    UNION ALL
    SELECT reported_at FROM reports_current
)
SELECT CAST(year(ts) AS INTEGER) AS "year", CAST(month(ts) AS INTEGER) AS "month", COUNT(*) AS reports
FROM (SELECT CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END AS ts FROM reports)
GROUP BY ALL
