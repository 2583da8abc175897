SELECT order_id, upper(region) AS region, sales_amount, quantity,
       sales_amount / nullif(quantity, 0) AS unit_price
FROM retail_orders
