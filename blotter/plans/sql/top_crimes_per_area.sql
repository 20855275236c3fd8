-- Five most frequent crime codes per area.
WITH reports AS (
    SELECT area, crime_code FROM reports_hist
    UNION ALL
    SELECT area, crime_code FROM reports_current
), counts AS (
    SELECT area, crime_code, COUNT(*) AS n FROM reports GROUP BY ALL
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY area ORDER BY n DESC, crime_code ASC) AS INTEGER) AS r
    FROM counts
)
SELECT area, crime_code, n AS "count", r AS "rank" FROM ranked WHERE r <= 5
