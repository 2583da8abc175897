SELECT file_name, count(*) AS row_count, count(DISTINCT order_id) AS orders,
       sum(sales_amount) AS sales_total
FROM csv_orders
GROUP BY file_name
