SELECT store_id, sum(sales_amount) AS total_sales,
       CASE WHEN total_sales > 50000 THEN 'High'
            WHEN total_sales > 20000 THEN 'Medium' ELSE 'Low' END AS tier
FROM silver_clean
GROUP BY store_id
