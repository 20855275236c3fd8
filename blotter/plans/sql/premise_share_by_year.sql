-- Reports per (report year, premise) and their share of the year.
WITH reports AS (
    SELECT premise_code, reported_at FROM reports_hist
    UNION ALL
    SELECT premise_code, reported_at FROM reports_current
), counts AS (
    SELECT CAST(year(ts) AS INTEGER) AS y, premise_code, COUNT(*) AS reports
    FROM (SELECT premise_code, CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END AS ts FROM reports)
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT y AS "year", premise_code, reports,
       round(reports / SUM(reports) OVER (PARTITION BY y), 4) AS share
FROM counts
