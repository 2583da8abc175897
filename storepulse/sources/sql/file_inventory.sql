SELECT file_name, sum(strlen(line) + 1)::BIGINT AS length
FROM order_csv_lines
WHERE file_name[1] NOT IN ('_', '.')
GROUP BY file_name
