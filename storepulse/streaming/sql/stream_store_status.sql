SELECT store_id, order_id, order_time, temperature,
       anomaly_flag::BIGINT + CASE WHEN temperature < 0 OR temperature > 35 THEN 1 ELSE 0 END > 0
           AS anomaly_detected,
       max(enqueued_time) OVER (PARTITION BY store_id) AS last_heard,
       last_heard < max(enqueued_time) OVER () - INTERVAL 24 HOURS AS is_silent
FROM timed_messages
WHERE store_id IS NOT NULL AND order_time <= enqueued_time + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY order_time DESC, message_id DESC) = 1
