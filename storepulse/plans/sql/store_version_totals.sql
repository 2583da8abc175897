-- The rows of star_schema_publish, without their freely chosen keys.
WITH orders AS (
    SELECT nullif(upper(trim(store_id, ' ')), '') AS store_id, order_time::DATE AS day,
           nullif(trim(region, ' '), '') AS region, sales_amount
    FROM silver_clean
), daily AS (
    SELECT store_id, day, region FROM orders
    WHERE store_id IS NOT NULL AND day IS NOT NULL AND region IS NOT NULL
    GROUP BY store_id, day, region
    QUALIFY row_number() OVER (PARTITION BY store_id, day ORDER BY count(*) DESC, region) = 1
), starts AS (
    SELECT * FROM daily
    QUALIFY region IS DISTINCT FROM lag(region) OVER (PARTITION BY store_id ORDER BY day)
), versions AS (
    SELECT store_id, region, CASE WHEN row_number() OVER history > 1 THEN day END AS valid_from,
           lead(day) OVER history AS valid_to
    FROM starts
    WINDOW history AS (PARTITION BY store_id ORDER BY day)
    UNION ALL
    SELECT DISTINCT store_id, NULL, NULL, NULL FROM orders ANTI JOIN daily USING (store_id)
)
SELECT versions.*, count(*) AS orders,
       sum(sales_amount) FILTER (isfinite(sales_amount)) AS total_sales
FROM versions JOIN orders
  ON versions.store_id IS NOT DISTINCT FROM orders.store_id
 AND CASE WHEN day IS NULL THEN valid_to IS NULL
          ELSE day >= coalesce(valid_from, day) AND day < coalesce(valid_to, day + 1) END
GROUP BY ALL
