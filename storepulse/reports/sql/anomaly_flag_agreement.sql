SELECT store_id,
       count(*) FILTER (anomaly_flag > 0 AND temperature NOT BETWEEN 0 AND 35) AS both_orders,
       count(*) FILTER (anomaly_flag > 0 AND temperature BETWEEN 0 AND 35) AS system_only,
       count(*) FILTER (anomaly_flag <= 0 AND temperature NOT BETWEEN 0 AND 35) AS temp_only,
       count(*) FILTER (anomaly_flag <= 0 AND temperature BETWEEN 0 AND 35) AS neither_orders,
       count(*) FILTER (anomaly_flag IS NULL OR temperature IS NULL) AS unknown_orders,
       both_orders / nullif(both_orders + system_only + temp_only, 0) AS agreement
FROM silver_clean
GROUP BY store_id
