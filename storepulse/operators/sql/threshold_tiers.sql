SELECT store_id, sum(sales_amount) AS raw_sales,
       CASE WHEN raw_sales > 50000 THEN 'High'
            WHEN raw_sales > 20000 THEN 'Medium' ELSE 'Low' END AS tier
FROM retail_orders
GROUP BY store_id
