SELECT delivery_no, count(*) AS row_count, count(device_id) AS device_rows,
       sum(sales_amount) AS sales_total
FROM (SELECT * FROM retail_orders UNION ALL BY NAME SELECT * FROM order_increments)
GROUP BY delivery_no
