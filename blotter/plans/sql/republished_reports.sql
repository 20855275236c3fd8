-- Report numbers in both files and whether the newer file changed their status.
WITH hist AS (
    SELECT incident_id, ANY_VALUE(status) AS status_hist FROM reports_hist GROUP BY ALL
)
SELECT h.incident_id, h.status_hist, bool_or(c.status IS DISTINCT FROM h.status_hist) AS status_changed
FROM hist h JOIN reports_current c ON h.incident_id = c.incident_id
GROUP BY ALL
