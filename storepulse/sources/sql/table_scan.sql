SELECT *
FROM retail_orders
