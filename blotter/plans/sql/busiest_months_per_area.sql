-- Three busiest months of each (area, report year); undated reports dropped.
WITH reports AS (
    SELECT area, reported_at FROM reports_hist
    UNION ALL
    SELECT area, reported_at FROM reports_current
), monthly AS (
    SELECT area, CAST(year(ts) AS INTEGER) AS y, CAST(month(ts) AS INTEGER) AS m, COUNT(*) AS n
    FROM (SELECT area, CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END AS ts FROM reports)
    WHERE ts IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY area, y ORDER BY n DESC, m ASC) AS INTEGER) AS r
    FROM monthly
)
SELECT area, y AS "year", m AS "month", n AS "count", r AS "rank" FROM ranked WHERE r <= 3
