WITH compared AS (
    SELECT b.order_id, a.is_temp_anomaly IS NULL AS is_new,
           concat_ws(',',
               CASE WHEN a.order_time IS DISTINCT FROM b.order_time THEN 'order_time' END,
               CASE WHEN a.store_id IS DISTINCT FROM b.store_id THEN 'store_id' END,
               CASE WHEN a.region IS DISTINCT FROM b.region THEN 'region' END,
               CASE WHEN a.sales_amount IS DISTINCT FROM b.sales_amount THEN 'sales_amount' END,
               CASE WHEN a.quantity IS DISTINCT FROM b.quantity THEN 'quantity' END,
               CASE WHEN a.temperature IS DISTINCT FROM b.temperature THEN 'temperature' END,
               CASE WHEN a.anomaly_flag IS DISTINCT FROM b.anomaly_flag THEN 'anomaly_flag' END,
               CASE WHEN a.anomaly_type IS DISTINCT FROM b.anomaly_type THEN 'anomaly_type' END
           ) AS changed_columns,
           a.sales_amount AS old_sales_amount, b.sales_amount AS new_sales_amount, b.delivery_no
    FROM silver_upsert AS b
    LEFT JOIN silver_clean AS a ON a.order_id IS NOT DISTINCT FROM b.order_id
)
SELECT order_id, CASE WHEN is_new THEN 'inserted' ELSE 'updated' END AS action, changed_columns,
       old_sales_amount, new_sales_amount, delivery_no
FROM compared
WHERE is_new OR changed_columns != ''
