SELECT anomaly_type, count(*) AS orders, count(DISTINCT store_id) AS stores,
       sum(is_temp_anomaly)::BIGINT AS temp_anomalies,
       sum(sales_amount) AS total_sales, avg(sales_amount) AS avg_sale,
       avg(sales_amount) / (
           SELECT nullif(avg(sales_amount), 0)
           FROM silver_clean
           WHERE anomaly_flag = 0 AND is_temp_anomaly = 0
       ) AS sale_ratio
FROM silver_clean
WHERE anomaly_flag > 0
GROUP BY anomaly_type
