-- Reports per area and report year with those of the year before and the change.
WITH reports AS (
    SELECT area, reported_at FROM reports_hist
    UNION ALL
    SELECT area, reported_at FROM reports_current
), yearly AS (
    SELECT area, CAST(year(ts) AS INTEGER) AS "year", COUNT(*) AS reports
    FROM (SELECT area, CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END AS ts FROM reports)
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT y.area, y."year", y.reports, p.reports AS previous_reports, y.reports - p.reports AS change
FROM yearly y LEFT JOIN yearly p ON y.area IS NOT DISTINCT FROM p.area AND p."year" = y."year" - 1
