-- Five most frequent method-of-operation codes per crime code.
WITH reports AS (
    SELECT crime_code, mo_codes FROM reports_hist
    UNION ALL
    SELECT crime_code, mo_codes FROM reports_current
), codes AS (
    SELECT crime_code, unnest(list_distinct(string_split_regex(trim(mo_codes), ' +'))) AS mo_code FROM reports
), counts AS (
    SELECT crime_code, mo_code, COUNT(*) AS reports FROM codes WHERE mo_code <> '' GROUP BY ALL
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY crime_code ORDER BY reports DESC, mo_code ASC) AS INTEGER) AS "rank"
    FROM counts
)
SELECT crime_code, mo_code, reports, "rank" FROM ranked WHERE "rank" <= 5
