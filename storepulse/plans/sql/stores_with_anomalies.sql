SELECT store_id, sum(sales_amount) AS total_sales, sum(anomaly_flag)::BIGINT AS anomaly_count
FROM silver_clean
GROUP BY store_id
HAVING anomaly_count > 0
