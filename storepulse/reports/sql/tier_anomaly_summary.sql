WITH totals AS (
    SELECT count(*) AS n, sum(sales_amount) AS sales, sum(anomaly_flag) AS weight,
           count(*) FILTER (anomaly_flag::BIGINT + is_temp_anomaly > 0) AS anomalous
    FROM silver_clean
    GROUP BY store_id
)
SELECT CASE WHEN sales > 50000 THEN 'High' WHEN sales > 20000 THEN 'Medium' ELSE 'Low' END AS tier,
       count(*) AS stores, sum(n)::BIGINT AS orders, sum(sales) AS total_sales,
       sum(anomalous)::BIGINT AS anomalous_orders, sum(anomalous) / sum(n) AS anomaly_rate,
       count(*) FILTER (weight > 0) AS stores_with_anomalies,
       sum(sales * weight) FILTER (weight > 0) / sum(weight) FILTER (weight > 0)
           AS weighted_avg_sales
FROM totals
GROUP BY tier
