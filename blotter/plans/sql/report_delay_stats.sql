-- Days from occurrence to report, per report year.
WITH reports AS (
    SELECT reported_at, occurred_at FROM reports_hist
    UNION ALL
    SELECT reported_at, occurred_at FROM reports_current
), dated AS (
    SELECT CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END AS r, CASE WHEN regexp_full_match(occurred_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(occurred_at, '%m/%d/%Y %I:%M:%S %p') END AS o FROM reports
), delays AS (
    SELECT CAST(year(r) AS INTEGER) AS report_year, datediff('day', CAST(o AS DATE), CAST(r AS DATE)) AS delay
    FROM dated WHERE r IS NOT NULL AND o IS NOT NULL
)
SELECT report_year, COUNT(*) AS reports, COUNT(*) FILTER (WHERE delay = 0) AS same_day,
       round(AVG(delay), 2) AS mean_delay_days, CAST(MAX(delay) AS INTEGER) AS max_delay_days
FROM delays GROUP BY ALL
