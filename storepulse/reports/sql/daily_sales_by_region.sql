SELECT region, order_time::DATE AS day, count(*) AS orders, sum(sales_amount) AS total_sales,
       sum(quantity)::BIGINT AS units_sold,
       sum(total_sales) OVER (
           PARTITION BY region ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
       ) AS sales_7d
FROM silver_clean
WHERE order_time IS NOT NULL
GROUP BY region, day
