-- Getis-Ord score of every 0.01-degree cell that holds located reports.
WITH cells AS (
    SELECT floor(CAST(lat::VARCHAR AS DECIMAL(20, 15)) * 100)::INT AS cell_lat,
           floor(CAST(lon::VARCHAR AS DECIMAL(20, 15)) * 100)::INT AS cell_lon,
           count(*) AS reports
    FROM (SELECT lat, lon FROM reports_hist UNION ALL SELECT lat, lon FROM reports_current)
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
    GROUP BY ALL
), moments AS (
    SELECT count(*) AS n, sum(reports)::HUGEINT AS total, sum(reports::HUGEINT * reports)::HUGEINT AS squares FROM cells
), around AS (
    SELECT c.cell_lat, c.cell_lon, any_value(c.reports) AS reports, count(*) AS w, sum(o.reports) AS t
    FROM cells c JOIN cells o
      ON o.cell_lat BETWEEN c.cell_lat - 1 AND c.cell_lat + 1 AND o.cell_lon BETWEEN c.cell_lon - 1 AND c.cell_lon + 1
    GROUP BY c.cell_lat, c.cell_lon
)
SELECT cell_lat, cell_lon, reports,
       CASE WHEN n > 1 AND n * squares > total * total AND w < n
            THEN (t::DOUBLE - total::DOUBLE / n * w)
                 / (sqrt((n * squares - total * total)::DOUBLE) / n * sqrt((n * w - w * w)::DOUBLE / (n - 1)))
       END AS z_score
FROM around CROSS JOIN moments
