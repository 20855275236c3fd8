-- Incidents and arrests per year, area and severity class with subtotals; newest version of each incident.
WITH versions AS (
    SELECT incident_id, reported_at, area, part, status, 1 AS newer FROM reports_current
    UNION ALL
    SELECT incident_id, reported_at, area, part, status, 0 FROM reports_hist
    WHERE incident_id NOT IN (SELECT incident_id FROM reports_current)
), incidents AS (
    SELECT incident_id,
           min(CASE WHEN regexp_full_match(reported_at, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M')
                    THEN year(try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p')) END)::INT AS year,
           coalesce(min(area)::VARCHAR, 'unknown') AS area, coalesce(min(part)::VARCHAR, 'unknown') AS part,
           coalesce(bool_or(status IN ('AA', 'JA')), false) AS arrest
    FROM versions GROUP BY incident_id
)
SELECT year, coalesce(area, 'all') AS area, coalesce(part, 'all') AS part, count(*) AS incidents,
       count(*) FILTER (arrest) AS arrests, count(*) FILTER (arrest) / count(*) AS arrest_share
FROM incidents WHERE year IS NOT NULL
GROUP BY GROUPING SETS ((year, area, part), (year, area), (year, part), (year))
