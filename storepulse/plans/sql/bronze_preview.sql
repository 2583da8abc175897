SELECT *, (SELECT count(*) FROM retail_orders) AS total_rows
FROM limit_preview
