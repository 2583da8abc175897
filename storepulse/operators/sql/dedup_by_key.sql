SELECT *
FROM timed_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_time, store_id, region, sales_amount, quantity, temperature, anomaly_flag,
             anomaly_type
) = 1
