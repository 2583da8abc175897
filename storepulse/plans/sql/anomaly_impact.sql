SELECT anomaly_flag::BIGINT + is_temp_anomaly > 0 AS anomaly_detected,
       sum(sales_amount) AS total_sales, count(DISTINCT order_id) AS orders
FROM silver_clean
GROUP BY anomaly_detected
