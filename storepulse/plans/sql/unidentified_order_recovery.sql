WITH sales AS (
    SELECT store_id, order_time, sales_amount, count(*) AS copies,
           store_id IS NOT NULL AND order_time IS NOT NULL
               AND coalesce(isfinite(sales_amount), false) AS is_complete
    FROM timed_orders WHERE order_id IS NULL
    GROUP BY store_id, order_time, sales_amount
), matched AS (
    SELECT sales.*, first(order_id ORDER BY
               abs(epoch_us(numbered.order_time) - epoch_us(sales.order_time)), order_id
           ) AS matched_order_id
    FROM sales LEFT JOIN timed_orders AS numbered
      ON numbered.store_id = sales.store_id AND numbered.sales_amount = sales.sales_amount
     AND is_complete AND order_id IS NOT NULL
     AND abs(epoch_us(numbered.order_time) - epoch_us(sales.order_time)) <= 60000000
    GROUP BY ALL
)
SELECT store_id, order_time, sales_amount, copies,
       CASE WHEN NOT is_complete THEN 'incomplete'
            WHEN matched_order_id IS NULL THEN 'recovered' ELSE 'matched' END AS status,
       matched_order_id
FROM matched
