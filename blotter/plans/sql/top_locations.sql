-- 100 street addresses with most reports, blanks normalized.
WITH reports AS (
    SELECT location FROM reports_hist
    UNION ALL
    SELECT location FROM reports_current
), counts AS (
    SELECT regexp_replace(trim(location), ' {2,}', ' ', 'g') AS loc, COUNT(*) AS n
    FROM reports WHERE location IS NOT NULL
    GROUP BY ALL
)
SELECT loc AS location, n AS reports,
       CAST(ROW_NUMBER() OVER (ORDER BY n DESC, loc COLLATE "C" ASC) AS INTEGER) AS "rank"
FROM counts
QUALIFY "rank" <= 100
