WITH judged AS (
    SELECT *, CASE WHEN temperature IS NULL THEN 'missing'
                   WHEN isnan(temperature) OR temperature < -50 OR temperature > 100 THEN 'invalid'
                   ELSE 'valid' END AS reading
    FROM silver_clean
)
SELECT region, reading,
       CASE WHEN reading = 'valid' THEN try_cast(floor(temperature / 5) * 5 AS INT) END AS band_low,
       count(*) AS orders, count(*) FILTER (anomaly_flag > 0) AS flagged_orders,
       sum(sales_amount) AS total_sales, avg(sales_amount) AS avg_sale
FROM judged
GROUP BY region, reading, band_low
