WITH earliest AS (
    SELECT * FROM timed_messages
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_time, store_id, region, sales_amount, quantity, temperature, anomaly_flag,
                 anomaly_type
    ) = 1
)
SELECT order_id, order_time, store_id, upper(region) AS region, sales_amount, quantity, temperature,
       anomaly_flag, coalesce(anomaly_type, 'None') AS anomaly_type,
       CASE WHEN temperature < 0 OR temperature > 35 THEN 1 ELSE 0 END AS is_temp_anomaly
FROM earliest
