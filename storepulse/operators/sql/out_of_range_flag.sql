SELECT order_id, temperature,
       CASE WHEN temperature < 0 OR temperature > 35 THEN 1 ELSE 0 END AS is_temp_anomaly
FROM retail_orders
