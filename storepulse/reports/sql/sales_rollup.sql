SELECT CASE grouping(region, month, store_id)
           WHEN 0 THEN 'store' WHEN 1 THEN 'month' WHEN 3 THEN 'region' ELSE 'total' END AS level,
       region, month, store_id, count(*) AS orders, count(DISTINCT store) AS stores,
       sum(sales_amount) AS total_sales, sum(quantity)::BIGINT AS units_sold,
       sum(anomaly_flag)::BIGINT AS system_anomalies
FROM (
    SELECT *, date_trunc('month', order_time)::TIMESTAMP AS month, store_id AS store
    FROM silver_clean
)
GROUP BY ROLLUP (region, month, store_id)
