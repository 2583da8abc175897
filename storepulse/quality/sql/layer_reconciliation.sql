WITH fates AS (
    SELECT upper(region) AS label, date_trunc('month', $parsed_time)::TIMESTAMP AS month,
           sales_amount,
           row_number() OVER (
               PARTITION BY order_id, order_time, store_id, region, sales_amount, quantity,
                            temperature, anomaly_flag, anomaly_type
           ) > 1 AS is_repeat,
           row_number() OVER (
               PARTITION BY order_id
               ORDER BY $parsed_time, store_id, region, sales_amount, quantity, temperature,
                        anomaly_flag, anomaly_type
           ) = 1 AS is_kept
    FROM retail_orders
)
SELECT label AS region, month, count(*) AS bronze_rows,
       count(*) FILTER (is_repeat) AS exact_repeats,
       count(*) - count(*) FILTER (is_repeat) - count(*) FILTER (is_kept) AS superseded_rows,
       count(*) FILTER (is_kept) AS silver_rows,
       sum(sales_amount) AS bronze_sales, sum(sales_amount) FILTER (is_kept) AS silver_sales
FROM fates
GROUP BY label, month
