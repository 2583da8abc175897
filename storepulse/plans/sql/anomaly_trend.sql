SELECT store_id, order_time::DATE AS day, sum(anomaly_flag)::BIGINT AS system_anomalies,
       sum(is_temp_anomaly)::BIGINT AS temp_anomalies, sum(sales_amount) AS sales
FROM silver_clean
GROUP BY store_id, day
