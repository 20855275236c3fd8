-- Row counts of the division distance job's filters and station join.
WITH reports AS (
    SELECT area, weapon_code, lat, lon FROM reports_hist
    UNION ALL
    SELECT area, weapon_code, lat, lon FROM reports_current
), firearm AS (
    SELECT * FROM reports WHERE weapon_code >= 100 AND weapon_code < 200
), located AS (
    SELECT * FROM firearm WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
)
SELECT 'reports' AS step, (SELECT COUNT(*) FROM reports) AS row_count
UNION ALL SELECT 'firearm', (SELECT COUNT(*) FROM firearm)
UNION ALL SELECT 'located', (SELECT COUNT(*) FROM located)
UNION ALL SELECT 'joined', (SELECT COUNT(*) FROM located l JOIN police_stations s ON l.area = s.prec)
UNION ALL SELECT 'stations', (SELECT COUNT(*) FROM police_stations)
