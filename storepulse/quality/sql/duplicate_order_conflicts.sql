SELECT order_id, count(*) AS copies,
       count(DISTINCT (order_time, store_id, region, sales_amount, quantity, temperature,
                       anomaly_flag, anomaly_type)) AS versions,
       concat_ws(',',
           CASE WHEN count(DISTINCT [order_time]) > 1 THEN 'order_time' END,
           CASE WHEN count(DISTINCT [store_id]) > 1 THEN 'store_id' END,
           CASE WHEN count(DISTINCT [region]) > 1 THEN 'region' END,
           CASE WHEN count(DISTINCT [sales_amount]) > 1 THEN 'sales_amount' END,
           CASE WHEN count(DISTINCT [quantity]) > 1 THEN 'quantity' END,
           CASE WHEN count(DISTINCT [temperature]) > 1 THEN 'temperature' END,
           CASE WHEN count(DISTINCT [anomaly_flag]) > 1 THEN 'anomaly_flag' END,
           CASE WHEN count(DISTINCT [anomaly_type]) > 1 THEN 'anomaly_type' END
       ) AS differing_columns,
       min(sales_amount) AS min_amount, max(sales_amount) AS max_amount
FROM retail_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
