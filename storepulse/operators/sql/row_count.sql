SELECT count(*) AS row_count
FROM retail_orders
