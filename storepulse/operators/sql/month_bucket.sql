SELECT date_trunc('month', order_time)::TIMESTAMP AS month, count(*) AS records
FROM timed_orders
GROUP BY month
