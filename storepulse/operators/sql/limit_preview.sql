SELECT *
FROM retail_orders
ORDER BY ALL
LIMIT 5
