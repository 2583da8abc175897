WITH versions AS (
    SELECT order_id, delivery_no,
           CASE WHEN isfinite(sales_amount) THEN sales_amount ELSE 0 END AS amount,
           (order_time, store_id, region, sales_amount, quantity, temperature, anomaly_flag,
            anomaly_type) AS version
    FROM order_versions
), steps AS (
    SELECT delivery_no, row_number() OVER history = 1 AS is_added,
           version IS DISTINCT FROM lag(version) OVER history AS differs,
           amount - lag(amount, 1, 0) OVER history AS change
    FROM versions
    WINDOW history AS (PARTITION BY order_id ORDER BY delivery_no NULLS FIRST)
)
SELECT delivery_no, count(*) FILTER (is_added) AS added_orders,
       count(*) FILTER (differs AND NOT is_added) AS corrected_orders,
       count(*) FILTER (NOT differs) AS resent_orders, sum(change) AS sales_change
FROM steps
WHERE delivery_no IS NOT NULL
GROUP BY delivery_no
