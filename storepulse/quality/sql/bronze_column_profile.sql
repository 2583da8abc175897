WITH cells AS (
    SELECT 'order_id' AS name, order_id::VARCHAR AS value, order_id::DOUBLE AS number,
           NULL::VARCHAR AS text
    FROM retail_orders
    UNION ALL SELECT 'order_time', order_time, NULL, order_time FROM retail_orders
    UNION ALL SELECT 'store_id', store_id, NULL, store_id FROM retail_orders
    UNION ALL SELECT 'region', region, NULL, region FROM retail_orders
    UNION ALL SELECT 'sales_amount', sales_amount::VARCHAR, sales_amount, NULL
    FROM retail_orders
    UNION ALL SELECT 'quantity', quantity::VARCHAR, quantity, NULL FROM retail_orders
    UNION ALL SELECT 'temperature', temperature::VARCHAR, temperature, NULL
    FROM retail_orders
    UNION ALL SELECT 'anomaly_flag', anomaly_flag::VARCHAR, anomaly_flag, NULL FROM retail_orders
    UNION ALL SELECT 'anomaly_type', anomaly_type, NULL, anomaly_type FROM retail_orders
)
SELECT name AS column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE value END) AS distinct_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_count,
       count(*) FILTER (isnan(number)) AS nan_count,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value,
       max(length(text))::INT AS max_length
FROM cells
GROUP BY name
