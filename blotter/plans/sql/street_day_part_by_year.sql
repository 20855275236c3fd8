-- Street reports per report year and part of day.
WITH reports AS (
    SELECT CAST(time_occ AS INTEGER) AS t, premise_code, reported_at FROM reports_hist
    UNION ALL
    SELECT TRY_CAST(time_occ AS INTEGER) AS t, premise_code, reported_at FROM reports_current
)
SELECT CAST(year(CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS "year", CASE WHEN t BETWEEN 500 AND 1159 THEN 'morning (05:00-11:59)' WHEN t BETWEEN 1200 AND 1659 THEN 'afternoon (12:00-16:59)' WHEN t BETWEEN 1700 AND 2059 THEN 'night (17:00-20:59)' WHEN t >= 2100 OR t <= 459 THEN 'midnight (21:00-04:59)' ELSE 'unknown' END AS time_of_day, COUNT(*) AS "count"
FROM reports WHERE premise_code = 101
GROUP BY ALL
