SELECT region, upper(region) AS label, count(*) AS records
FROM retail_orders
GROUP BY region
