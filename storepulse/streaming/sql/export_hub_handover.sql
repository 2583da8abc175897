WITH received AS (
    SELECT *, false AS from_hub FROM timed_orders
    UNION ALL BY NAME
    SELECT *, true AS from_hub FROM timed_messages
), kept AS (
    SELECT * FROM received
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_time, store_id, region, sales_amount, quantity, temperature, anomaly_flag,
                 anomaly_type, from_hub
    ) = 1
), totals AS (
    SELECT store_id, sum(sales_amount) AS total_sales,
           CASE WHEN total_sales > 50000 THEN 'High'
                WHEN total_sales > 20000 THEN 'Medium' ELSE 'Low' END AS tier,
           count(*) AS orders, count(*) FILTER (from_hub) AS hub_orders
    FROM kept GROUP BY store_id
)
SELECT totals.store_id, totals.total_sales, totals.tier, exported.total_sales AS export_sales,
       exported.tier AS export_tier, orders, hub_orders
FROM totals
LEFT JOIN store_performance AS exported ON totals.store_id IS NOT DISTINCT FROM exported.store_id
