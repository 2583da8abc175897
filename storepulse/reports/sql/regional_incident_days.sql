WITH placed AS (
    SELECT *, order_time::DATE AS day
    FROM silver_clean
    WHERE region IS NOT NULL AND store_id IS NOT NULL AND order_time IS NOT NULL
), types AS (
    SELECT region, day, anomaly_type AS top_type
    FROM placed
    WHERE anomaly_flag > 0
    GROUP BY region, day, anomaly_type
    QUALIFY row_number() OVER (
        PARTITION BY region, day ORDER BY count(DISTINCT store_id) DESC, anomaly_type
    ) = 1
)
SELECT region, day, count(DISTINCT store_id) AS trading_stores,
       count(DISTINCT store_id) FILTER (anomaly_flag > 0) AS failing_stores,
       count(*) FILTER (anomaly_flag > 0) AS flagged_orders, top_type
FROM placed JOIN types USING (region, day)
GROUP BY region, day, top_type
HAVING failing_stores >= 2 AND 3 * failing_stores >= trading_stores
