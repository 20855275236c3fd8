-- ZIP codes with a known income ranked both ways.
WITH income AS (
    SELECT zip_code, TRY_CAST(regexp_extract(trim(replace(replace(median_income, '$', ''), ',', '')), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS income FROM zip_income
)
SELECT zip_code, income,
       CAST(ROW_NUMBER() OVER (ORDER BY income DESC, zip_code ASC) AS INTEGER) AS rank_desc,
       CAST(ROW_NUMBER() OVER (ORDER BY income ASC, zip_code DESC) AS INTEGER) AS rank_asc
FROM income WHERE income IS NOT NULL
