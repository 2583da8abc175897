WITH states AS (
    SELECT 0 AS state UNION SELECT delivery_no FROM order_increments
), current_orders AS (
    SELECT state, store_id, sales_amount
    FROM states JOIN order_versions ON coalesce(delivery_no, 0) <= state
    QUALIFY row_number() OVER (
        PARTITION BY state, order_id ORDER BY delivery_no DESC NULLS LAST
    ) = 1
), tiers AS (
    SELECT state, store_id, sum(sales_amount) AS sales,
           CASE WHEN sales > 50000 THEN 'High'
                WHEN sales > 20000 THEN 'Medium' ELSE 'Low' END AS tier
    FROM current_orders
    WHERE store_id IS NOT NULL
    GROUP BY state, store_id
), grid AS (
    SELECT store_id, state, sales, tier
    FROM states JOIN (SELECT DISTINCT store_id FROM tiers) ON true
    LEFT JOIN tiers USING (state, store_id)
    QUALIFY tier IS DISTINCT FROM lag(tier) OVER (PARTITION BY store_id ORDER BY state)
)
SELECT store_id, state AS from_delivery,
       lead(state) OVER (PARTITION BY store_id ORDER BY state) AS to_delivery,
       tier, sales AS opening_sales
FROM grid
QUALIFY tier IS NOT NULL
