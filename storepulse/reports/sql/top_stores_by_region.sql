WITH totals AS (
    SELECT region, date_trunc('month', order_time)::TIMESTAMP AS month, store_id,
           sum(sales_amount) FILTER (isfinite(sales_amount)) AS total_sales,
           sum(anomaly_flag)::BIGINT AS system_anomalies
    FROM silver_clean
    WHERE store_id IS NOT NULL AND order_time IS NOT NULL
    GROUP BY region, month, store_id
)
SELECT region, month,
       (row_number() OVER (
           PARTITION BY region, month ORDER BY round(total_sales, 2) DESC, store_id
       ))::INT AS sales_rank,
       store_id, total_sales, system_anomalies
FROM totals
WHERE total_sales IS NOT NULL
QUALIFY sales_rank <= 5
