SELECT store_id, order_time AS gap_start,
       lead(order_time) OVER (PARTITION BY store_id ORDER BY order_time) AS gap_end,
       (epoch_us(gap_end) - epoch_us(order_time)) / 3.6e9 AS gap_hours,
       coalesce(bool_or(anomaly_flag > 0), false) AS after_anomaly
FROM silver_clean
WHERE store_id IS NOT NULL AND order_time IS NOT NULL
GROUP BY store_id, order_time
QUALIFY gap_hours > 72
