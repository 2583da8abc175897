WITH turns AS (
    SELECT store_id, order_time, order_id, anomaly_flag > 0 AS is_flagged
    FROM silver_clean
    WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND order_time IS NOT NULL
      AND anomaly_flag IS NOT NULL
    QUALIFY is_flagged
        <> lag(is_flagged, 1, false) OVER (PARTITION BY store_id ORDER BY order_time, order_id)
), spans AS (
    SELECT store_id, is_flagged,
           epoch_us(lead(order_time) OVER by_time) - epoch_us(order_time) AS to_recovery,
           epoch_us(lead(order_time, 2) OVER by_time) - epoch_us(order_time) AS to_next
    FROM turns
    WINDOW by_time AS (PARTITION BY store_id ORDER BY order_time, order_id)
)
SELECT store_id, count(*) AS failures, avg(to_recovery) / 3.6e9 AS mean_hours_to_recover,
       avg(to_next) / 3.6e9 AS mean_hours_between, bool_or(to_recovery IS NULL) AS is_failing
FROM spans
WHERE is_flagged
GROUP BY store_id
