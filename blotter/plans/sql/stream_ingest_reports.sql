-- Both report files as typed rows: report number, file, report time and occurrence time of day.
WITH reports AS (
    SELECT 'hist' AS source, * REPLACE (CAST(time_occ AS INTEGER) AS time_occ) FROM reports_hist
    UNION ALL
    SELECT 'current' AS source, * REPLACE (TRY_CAST(time_occ AS INTEGER) AS time_occ) FROM reports_current
)
SELECT incident_id, source, CASE WHEN regexp_full_match(reported_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M') THEN try_strptime(reported_at, '%m/%d/%Y %I:%M:%S %p') END AS reported_at, time_occ
FROM reports
