-- Republished reports with a changed status, per older-file area and status change.
WITH hist AS (
    SELECT incident_id, ANY_VALUE(area) AS area, ANY_VALUE(status) AS status_from FROM reports_hist GROUP BY ALL
), current_ AS (
    SELECT DISTINCT incident_id, status AS status_to FROM reports_current
)
SELECT h.area, h.status_from, c.status_to, COUNT(*) AS reports
FROM current_ c JOIN hist h ON c.incident_id = h.incident_id
WHERE h.status_from IS DISTINCT FROM c.status_to
GROUP BY ALL
