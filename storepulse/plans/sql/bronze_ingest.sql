SELECT * EXCLUDE (line_id, file_name, line, fields)
FROM csv_orders
