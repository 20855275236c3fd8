-- Report rows failing each basic value check.
WITH reports AS (
    SELECT * REPLACE (CAST(time_occ AS INTEGER) AS time_occ) FROM reports_hist UNION ALL SELECT * REPLACE (TRY_CAST(time_occ AS INTEGER) AS time_occ) FROM reports_current
)
SELECT 'bad_reported_at' AS "check", COUNT(*) FILTER (WHERE (CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END) IS NULL) AS failing_rows FROM reports
UNION ALL SELECT 'bad_time_occ', COUNT(*) FILTER (WHERE time_occ IS NULL OR time_occ < 0 OR time_occ > 2359 OR time_occ % 100 > 59) FROM reports
UNION ALL SELECT 'unknown_descent', COUNT(*) FILTER (WHERE descent IS NOT NULL AND descent NOT IN ('A','B','C','D','F','G','H','I','J','K','L','O','P','S','U','V','W','X','Z')) FROM reports
UNION ALL SELECT 'zero_coordinate', COUNT(*) FILTER (WHERE lat = 0 OR lon = 0) FROM reports
UNION ALL SELECT 'negative_age', COUNT(*) FILTER (WHERE victim_age < 0) FROM reports
