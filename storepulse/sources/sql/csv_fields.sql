-- Each data line with its fields, unquoted; an empty field is null.
SELECT line_id, file_name, line,
       list_transform(
           regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
           lambda field: nullif(trim(field, '"'), '')
       ) AS fields
FROM order_csv_lines
WHERE regexp_matches(line, '\S') AND NOT starts_with(replace(line, '"', ''), 'order_id,order_time,')
