-- Report areas and station precincts with report counts and divisions.
WITH reports AS (
    SELECT area FROM reports_hist
    UNION ALL
    SELECT area FROM reports_current
), per_area AS (
    SELECT area, COUNT(*) AS n FROM reports GROUP BY ALL
)
SELECT COALESCE(p.area, s.prec) AS area, COALESCE(p.n, 0) AS report_count, s.division
FROM per_area p FULL OUTER JOIN police_stations s ON p.area = s.prec
