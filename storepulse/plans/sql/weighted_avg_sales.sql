SELECT sum(total_sales * anomaly_count) / sum(anomaly_count) AS weighted_avg_sales
FROM stores_with_anomalies
