-- Status of every non-header line of the CSV exports.
WITH lines AS (
    SELECT file_name, line_no, line,
           length(regexp_replace(line, '"[^"]*("|$)', '', 'g'))
             - length(replace(regexp_replace(line, '"[^"]*("|$)', '', 'g'), ',', '')) + 1 AS fields
    FROM report_csv_lines WHERE line_no > 1
)
SELECT file_name, line_no,
       CASE WHEN trim(line) = '' THEN 'blank'
            WHEN fields < 28 THEN 'too_few_fields'
            WHEN fields > 28 THEN 'too_many_fields'
            ELSE 'ok' END AS status
FROM lines
