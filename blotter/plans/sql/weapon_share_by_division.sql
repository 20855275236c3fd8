-- Reports per own-station division and report year by weapon kind, with the firearm share.
WITH reports AS (
    SELECT area, weapon_code, reported_at FROM reports_hist
    UNION ALL
    SELECT area, weapon_code, reported_at FROM reports_current
), dated AS (
    SELECT area, weapon_code, CAST(year(CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END) AS INTEGER) AS y FROM reports
), counts AS (
    SELECT s.division, d.y AS "year", COUNT(*) AS reports,
           COUNT(*) FILTER (WHERE weapon_code >= 100 AND weapon_code < 200) AS firearm,
           COUNT(*) FILTER (WHERE weapon_code IS NOT NULL AND NOT (weapon_code >= 100 AND weapon_code < 200)) AS other_weapon,
           COUNT(*) FILTER (WHERE weapon_code IS NULL) AS no_weapon
    FROM dated d JOIN police_stations s ON d.area = s.prec
    WHERE d.y IS NOT NULL
    GROUP BY ALL
)
SELECT *, round(firearm / reports, 4) AS firearm_share FROM counts
