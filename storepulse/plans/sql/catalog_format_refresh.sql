-- with second_totals = delivered_totals
SELECT 'first' AS target, table_name, 'parquet' AS table_format, row_count, sales_total
FROM table_totals
UNION ALL
SELECT 'second', table_name, 'orc', row_count, sales_total
FROM second_totals
