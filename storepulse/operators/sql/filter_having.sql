SELECT store_id, sum(anomaly_flag)::BIGINT AS anomaly_count
FROM retail_orders
GROUP BY store_id
HAVING sum(anomaly_flag) > 0
