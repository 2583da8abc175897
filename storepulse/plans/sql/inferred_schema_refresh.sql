-- with retail_orders = bronze_ingest
WITH filled AS (
    SELECT 'bronze.bronze' AS table_name, inferred_type AS sales_type, filled_count AS sales_rows
    FROM csv_schema_inference WHERE column_name = 'sales_amount'
    UNION ALL SELECT 'silver.retail_cleaned', 'double', count(sales_amount) FROM silver_clean
    UNION ALL SELECT 'gold.monthly_sales', 'double', count(total_sales) FROM monthly_sales
    UNION ALL SELECT 'gold.anomaly_trend', 'double', count(sales) FROM anomaly_trend
    UNION ALL SELECT 'gold.anomaly_impact', 'double', count(total_sales) FROM anomaly_impact
    UNION ALL SELECT 'gold.store_performance', 'double', count(total_sales) FROM store_performance
    UNION ALL SELECT 'gold.weighted_avg_sales_vs_anomalies', 'double', count(weighted_avg_sales)
    FROM weighted_avg_sales
)
SELECT table_name, row_count, sales_type, sales_rows, sales_total
FROM table_totals JOIN filled USING (table_name)
