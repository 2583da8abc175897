SELECT region, store_id, sum(sales_amount) AS sales, sum(quantity)::BIGINT AS units,
       sum(anomaly_flag)::BIGINT AS system_anomalies
FROM retail_orders
GROUP BY region, store_id
