WITH timed AS (
    SELECT * REPLACE ($parsed_time AS order_time) FROM order_increments AS offered
    WHERE NOT EXISTS (FROM retail_orders WHERE order_id IS NOT DISTINCT FROM offered.order_id)
)
SELECT * FROM timed
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_time, store_id, region, sales_amount, quantity, temperature, anomaly_flag,
             anomaly_type, device_id, delivery_no
) = 1
