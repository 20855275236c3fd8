-- Every spelling of each area number per file.
SELECT area, 'hist' AS source, area_name, COUNT(*) AS reports FROM reports_hist GROUP BY ALL
UNION ALL
SELECT area, 'current' AS source, area_name, COUNT(*) AS reports FROM reports_current GROUP BY ALL
