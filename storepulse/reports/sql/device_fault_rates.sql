SELECT store_id, device_id, count(*) AS orders,
       count(*) FILTER (anomaly_flag::BIGINT + is_temp_anomaly > 0) AS anomalous_orders,
       anomalous_orders / orders AS anomaly_rate,
       sum(anomalous_orders) OVER neighbours / sum(orders) OVER neighbours AS other_devices_rate
FROM silver_upsert
WHERE store_id IS NOT NULL AND device_id IS NOT NULL
GROUP BY store_id, device_id
WINDOW neighbours AS (
    PARTITION BY store_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
