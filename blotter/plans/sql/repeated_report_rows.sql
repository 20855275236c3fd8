-- Report rows repeated verbatim within a file, per report number.
WITH rows_ AS (
    SELECT 'hist' AS source, * FROM reports_hist
    UNION ALL BY NAME
    SELECT 'current' AS source, * FROM reports_current
), copies AS (
    SELECT source, incident_id, COUNT(*) AS n FROM rows_ r
    GROUP BY source, incident_id, r
    HAVING COUNT(*) >= 2
)
SELECT source, incident_id, MAX(n) AS copies FROM copies GROUP BY ALL
