-- with retail_orders = delivered_rows
SELECT *
FROM table_totals
