WITH claims AS (
    SELECT order_id, store_id,
           min(CASE WHEN isfinite(sales_amount) THEN sales_amount ELSE 0 END) AS low,
           max(CASE WHEN isfinite(sales_amount) THEN sales_amount ELSE 0 END) AS high,
           count(*) OVER (PARTITION BY order_id) > 1 AS is_contested
    FROM retail_orders
    GROUP BY order_id, store_id
)
SELECT store_id,
       sum(CASE WHEN is_contested THEN least(low, 0) ELSE low END) AS min_sales,
       sum(CASE WHEN is_contested THEN greatest(high, 0) ELSE high END) AS max_sales,
       CASE WHEN min_sales > 50000 THEN 'High' WHEN min_sales > 20000 THEN 'Medium' ELSE 'Low' END
           AS min_tier,
       CASE WHEN max_sales > 50000 THEN 'High' WHEN max_sales > 20000 THEN 'Medium' ELSE 'Low' END
           AS max_tier,
       min_tier <> max_tier AS tier_unstable
FROM claims
GROUP BY store_id
