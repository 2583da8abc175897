-- Each order as cleaned in the export, with a null delivery, and in every delivery that has it.
WITH timed AS (
    SELECT * REPLACE ($parsed_time AS order_time) FROM order_increments
), earliest AS (
    SELECT * FROM timed
    QUALIFY row_number() OVER (
        PARTITION BY order_id, delivery_no
        ORDER BY order_time, store_id, region, sales_amount, quantity, temperature, anomaly_flag,
                 anomaly_type, device_id
    ) = 1
)
SELECT * FROM silver_clean
UNION ALL BY NAME
SELECT * REPLACE (upper(region) AS region, coalesce(anomaly_type, 'None') AS anomaly_type),
       CASE WHEN temperature < 0 OR temperature > 35 THEN 1 ELSE 0 END AS is_temp_anomaly
FROM earliest
