-- Both report files as one typed table.
WITH reports AS (
    SELECT 'hist' AS source, * REPLACE (CAST(time_occ AS INTEGER) AS time_occ) FROM reports_hist
    UNION ALL
    SELECT 'current' AS source, * REPLACE (TRY_CAST(time_occ AS INTEGER) AS time_occ) FROM reports_current
)
SELECT incident_id, source, CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END AS reported_at, CASE WHEN regexp_full_match(occurred_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(occurred_at, '%m/%d/%Y %I:%M:%S %p') END AS occurred_at, time_occ, area, crime_code,
       descent, premise_code, weapon_code,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 THEN lat END AS lat,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 THEN lon END AS lon
FROM reports
