-- NULL counts of every column of each report file.
WITH h AS (
    UNPIVOT (SELECT COUNT(*) AS "__rows", COUNT(*) - COUNT(COLUMNS(*)) FROM reports_hist)
    ON COLUMNS(* EXCLUDE ("__rows")) INTO NAME column_name VALUE nulls
), c AS (
    UNPIVOT (SELECT COUNT(*) AS "__rows", COUNT(*) - COUNT(COLUMNS(*)) FROM reports_current)
    ON COLUMNS(* EXCLUDE ("__rows")) INTO NAME column_name VALUE nulls
)
SELECT 'hist' AS source, column_name, "__rows" AS "rows", CAST(nulls AS BIGINT) AS nulls FROM h
UNION ALL
SELECT 'current' AS source, column_name, "__rows" AS "rows", CAST(nulls AS BIGINT) AS nulls FROM c
