-- Three busiest months of each occurrence year.
WITH reports AS (
    SELECT occurred_at FROM reports_hist
    UNION ALL
    SELECT occurred_at FROM reports_current
), monthly AS (
    SELECT CAST(year(ts) AS INTEGER) AS y, CAST(month(ts) AS INTEGER) AS m, COUNT(*) AS n
    FROM (SELECT CASE WHEN regexp_full_match(occurred_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(occurred_at, '%m/%d/%Y %I:%M:%S %p') END AS ts FROM reports)
    GROUP BY ALL
), ranked AS (
    SELECT y, m, n, CAST(ROW_NUMBER() OVER (PARTITION BY y ORDER BY n DESC, m ASC) AS INTEGER) AS r
    FROM monthly
)
SELECT y AS "year", m AS "month", n AS "count", r AS "rank" FROM ranked WHERE r <= 3
