-- ZIP income rows with the money text parsed to whole dollars.
SELECT zip_code, community,
       TRY_CAST(regexp_extract(trim(replace(replace(median_income, '$', ''), ',', '')), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS income
FROM zip_income
