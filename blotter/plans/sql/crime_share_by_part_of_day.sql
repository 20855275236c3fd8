-- Reports per crime code and part of day.
WITH reports AS (
    SELECT crime_code, CAST(time_occ AS INTEGER) AS t FROM reports_hist
    UNION ALL
    SELECT crime_code, TRY_CAST(time_occ AS INTEGER) AS t FROM reports_current
)
SELECT crime_code, CASE WHEN t BETWEEN 500 AND 1159 THEN 'morning (05:00-11:59)' WHEN t BETWEEN 1200 AND 1659 THEN 'afternoon (12:00-16:59)' WHEN t BETWEEN 1700 AND 2059 THEN 'night (17:00-20:59)' WHEN t >= 2100 OR t <= 459 THEN 'midnight (21:00-04:59)' ELSE 'unknown' END AS time_of_day, COUNT(*) AS "count"
FROM reports GROUP BY ALL
