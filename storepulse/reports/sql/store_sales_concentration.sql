SELECT *, row_number() OVER ranking AS sales_rank,
       total_sales / sum(total_sales) OVER () AS sales_share,
       sum(total_sales) OVER ranking / sum(total_sales) OVER () AS cumulative_share
FROM store_performance
WHERE store_id IS NOT NULL AND isfinite(total_sales) AND round(total_sales, 2) >= 0.01
WINDOW ranking AS (ORDER BY round(total_sales, 2) DESC, store_id)
