SELECT order_time, count(*) AS row_count, min(order_id) AS lowest_order_id
FROM retail_orders
WHERE order_time IS NOT NULL AND $parsed_time IS NULL
GROUP BY order_time
