SELECT coalesce(o.store_id, n.store_id) AS store_id, coalesce(o.day, n.day) AS day,
       CASE WHEN o.temp_anomalies IS NULL THEN 'inserted'
            WHEN n.temp_anomalies IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       o.system_anomalies AS old_system_anomalies, n.system_anomalies AS new_system_anomalies,
       o.temp_anomalies AS old_temp_anomalies, n.temp_anomalies AS new_temp_anomalies,
       o.sales AS old_sales, n.sales AS new_sales
FROM anomaly_trend o
FULL JOIN corrected_trend n
    ON o.store_id IS NOT DISTINCT FROM n.store_id AND o.day IS NOT DISTINCT FROM n.day
WHERE o.system_anomalies IS DISTINCT FROM n.system_anomalies
   OR o.temp_anomalies IS DISTINCT FROM n.temp_anomalies
   OR round(o.sales, 2) IS DISTINCT FROM round(n.sales, 2)
