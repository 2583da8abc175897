SELECT region, date_trunc('month', order_time)::TIMESTAMP AS month,
       sum(sales_amount) AS total_sales, sum(quantity)::BIGINT AS units_sold
FROM silver_clean
GROUP BY region, month
