SELECT * REPLACE ($parsed_time AS order_time)
FROM retail_orders
