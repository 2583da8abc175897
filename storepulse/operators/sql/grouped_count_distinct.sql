SELECT anomaly_flag, sum(sales_amount) AS sales, count(DISTINCT order_id) AS orders
FROM retail_orders
GROUP BY anomaly_flag
