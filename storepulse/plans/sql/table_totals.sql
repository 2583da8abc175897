SELECT 'bronze.bronze' AS table_name, count(*) AS row_count, sum(sales_amount) AS sales_total
FROM retail_orders
UNION ALL SELECT 'silver.retail_cleaned', count(*), sum(sales_amount) FROM silver_clean
UNION ALL SELECT 'gold.monthly_sales', count(*), sum(total_sales) FROM monthly_sales
UNION ALL SELECT 'gold.anomaly_trend', count(*), sum(sales) FROM anomaly_trend
UNION ALL SELECT 'gold.anomaly_impact', count(*), sum(total_sales) FROM anomaly_impact
UNION ALL SELECT 'gold.store_performance', count(*), sum(total_sales) FROM store_performance
UNION ALL SELECT 'gold.weighted_avg_sales_vs_anomalies', count(*), sum(weighted_avg_sales)
FROM weighted_avg_sales
