SELECT sum(sales_amount * quantity) / nullif(sum(quantity), 0) AS weighted_mean
FROM retail_orders
