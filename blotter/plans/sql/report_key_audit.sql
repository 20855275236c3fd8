-- Rows, distinct, repeated and changed report numbers over both files.
WITH reports AS (
    SELECT * REPLACE (CAST(time_occ AS INTEGER) AS time_occ) FROM reports_hist UNION ALL SELECT * REPLACE (TRY_CAST(time_occ AS INTEGER) AS time_occ) FROM reports_current
), variants AS (
    SELECT incident_id, COUNT(*) AS n FROM reports r GROUP BY incident_id, r
), per_key AS (
    SELECT incident_id, SUM(n) AS "rows", COUNT(*) AS variants FROM variants GROUP BY incident_id
)
SELECT CAST(SUM("rows") AS BIGINT) AS row_count, COUNT(*) AS key_count,
       COUNT(*) FILTER (WHERE "rows" > 1) AS repeated_keys,
       COUNT(*) FILTER (WHERE variants > 1) AS changed_keys,
       SUM("rows") <> COUNT(*) AS has_duplicates
FROM per_key
