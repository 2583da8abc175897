SELECT order_id, anomaly_flag,
       CASE WHEN temperature < 0 OR temperature > 35 THEN 1 ELSE 0 END AS is_temp_anomaly,
       anomaly_flag::BIGINT + is_temp_anomaly > 0 AS anomaly_detected
FROM retail_orders
