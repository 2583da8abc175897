WITH days AS (
    SELECT *, coalesce(system_anomalies > 0, false) OR temp_anomalies > 0 AS is_disturbed,
           avg(sales) FILTER (NOT is_disturbed)
               OVER (PARTITION BY store_id, dayofweek(day)) AS usual
    FROM anomaly_trend
    WHERE store_id IS NOT NULL AND day IS NOT NULL AND isfinite(sales)
)
SELECT store_id, count(*) AS disturbed_days, sum(sales) AS actual_sales,
       sum(usual) AS expected_sales, sum(usual) - sum(sales) AS lost_sales
FROM days
WHERE is_disturbed AND usual IS NOT NULL
GROUP BY store_id
