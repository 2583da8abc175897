SELECT o.order_id, o.store_id, o.sales_amount, a.order_id AS anomaly_order_id, a.anomaly_type,
       (epoch_us(o.order_time) - epoch_us(a.order_time)) // 1000000 AS seconds_after
FROM silver_clean o
JOIN silver_clean a
    ON o.store_id = a.store_id
   AND a.order_time BETWEEN o.order_time - INTERVAL 2 HOURS AND o.order_time
WHERE o.order_id IS NOT NULL AND a.order_id IS NOT NULL
  AND a.anomaly_flag > 0 AND coalesce(o.anomaly_flag, 0) <= 0
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY a.order_time DESC, a.order_id DESC) = 1
