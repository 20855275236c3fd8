-- One wide row for every report row.
WITH reports AS (
    SELECT incident_id, reported_at, time_occ AS t, descent, area, lat, lon FROM reports_hist
    UNION ALL
    SELECT incident_id, reported_at, TRY_CAST(time_occ AS INTEGER), descent, area, lat, lon FROM reports_current
), geo AS (
    SELECT TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon,
           MAX(CASE WHEN regexp_full_match(zip_code, '[0-9]+') THEN TRY_CAST(zip_code AS INTEGER) END) AS zip_code
    FROM geo_points GROUP BY 1, 2
), joined AS (
    SELECT r.*, g.zip_code, s.division, i.median_income,
           pow(sin((radians(s.y) - radians(r.lat)) / 2), 2) + cos(radians(r.lat)) * cos(radians(s.y)) * pow(sin((radians(s.x) - radians(r.lon)) / 2), 2) AS a
    FROM reports r
    LEFT JOIN geo g ON r.lat = g.lat AND r.lon = g.lon
    LEFT JOIN zip_income i ON g.zip_code = i.zip_code
    LEFT JOIN police_stations s ON r.area = s.prec
)
SELECT incident_id,
       CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END AS reported_at,
       CASE WHEN t BETWEEN 500 AND 1159 THEN 'morning (05:00-11:59)' WHEN t BETWEEN 1200 AND 1659 THEN 'afternoon (12:00-16:59)' WHEN t BETWEEN 1700 AND 2059 THEN 'night (17:00-20:59)' WHEN t >= 2100 OR t <= 459 THEN 'midnight (21:00-04:59)' ELSE 'unknown' END AS day_part,
       CASE descent WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese' WHEN 'D' THEN 'Cambodian' WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian' WHEN 'H' THEN 'Hispanic/Latin/Mexican' WHEN 'I' THEN 'American Indian/Alaskan Native' WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean' WHEN 'L' THEN 'Laotian' WHEN 'O' THEN 'Other' WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan' WHEN 'U' THEN 'Hawaiian' WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'X' THEN 'Unknown' WHEN 'Z' THEN 'Asian Indian' ELSE 'Missing Descent' END AS descent_label,
       zip_code,
       TRY_CAST(regexp_extract(trim(replace(replace(median_income, '$', ''), ',', '')), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS income,
       division,
       CASE WHEN lat <> 0 AND lon <> 0 THEN round(2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)), 3) END AS distance_km
FROM joined
