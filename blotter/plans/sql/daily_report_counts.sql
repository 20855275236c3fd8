-- Reports per report day with a running total within the year.
WITH reports AS (
    SELECT reported_at FROM reports_hist
    UNION ALL
    SELECT reported_at FROM reports_current
), daily AS (
    SELECT CAST(ts AS DATE) AS report_day, COUNT(*) AS reports
    FROM (SELECT CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END AS ts FROM reports)
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT report_day, reports,
       CAST(SUM(reports) OVER (PARTITION BY year(report_day) ORDER BY report_day
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS year_to_date
FROM daily
