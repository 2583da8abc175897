SELECT coalesce(anomaly_type, 'None') AS label, count(*) AS records,
       count(*) - count(anomaly_type) AS filled
FROM retail_orders
GROUP BY label
