WITH ordered AS (
    SELECT *, sum(1 - is_temp_anomaly) OVER by_time AS run,
           lead(order_time) OVER by_time AS next_time, row_number() OVER by_time AS place
    FROM silver_clean
    WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND order_time IS NOT NULL
      AND temperature IS NOT NULL
    WINDOW by_time AS (PARTITION BY store_id ORDER BY order_time, order_id)
)
SELECT store_id, arg_min(order_id, place) AS first_order_id, min(order_time) AS start_time,
       max(order_time) AS end_time, arg_max_null(next_time, place) AS recovered_at,
       count(*) AS readings, min(temperature) FILTER (NOT isnan(temperature)) AS min_temp,
       max(temperature) FILTER (NOT isnan(temperature)) AS max_temp, sum(sales_amount) AS sales
FROM ordered
WHERE is_temp_anomaly = 1
GROUP BY store_id, run
