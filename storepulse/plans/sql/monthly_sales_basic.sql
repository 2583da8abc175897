SELECT region, month, total_sales
FROM monthly_sales
