SELECT order_id, order_time, $parsed_time AS parsed_time
FROM retail_orders
