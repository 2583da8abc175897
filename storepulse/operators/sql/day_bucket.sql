SELECT order_time::DATE AS day, count(*) AS records
FROM timed_orders
GROUP BY day
