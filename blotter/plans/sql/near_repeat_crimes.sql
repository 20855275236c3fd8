-- Reports that follow an earlier report of the same crime within 14 days and 0.2 km.
WITH kept AS (
    SELECT row_number() OVER () AS id, crime_code, lat, lon, day
    FROM (SELECT crime_code, lat, lon, try_strptime(occurred_at, '%m/%d/%Y %I:%M:%S %p')::DATE AS day, occurred_at FROM reports_hist
          UNION ALL
          SELECT crime_code, lat, lon, try_strptime(occurred_at, '%m/%d/%Y %I:%M:%S %p')::DATE, occurred_at FROM reports_current)
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 AND day IS NOT NULL
      AND regexp_full_match(occurred_at, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M')
), pairs AS (
    SELECT l.id, pow(sin((radians(l.lat) - radians(e.lat)) / 2), 2)
                 + cos(radians(e.lat)) * cos(radians(l.lat)) * pow(sin((radians(l.lon) - radians(e.lon)) / 2), 2) AS a
    FROM kept l JOIN kept e ON l.crime_code = e.crime_code AND l.day - e.day BETWEEN 1 AND 14
), repeats AS (
    SELECT DISTINCT id FROM pairs WHERE round(2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)), 3) <= 0.2
)
SELECT crime_code, count(*) AS reports, count(r.id) AS near_repeats
FROM kept LEFT JOIN repeats r USING (id)
GROUP BY crime_code
