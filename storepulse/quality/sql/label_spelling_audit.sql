WITH labels AS (
    SELECT 'store_id' AS column_name, store_id AS label, sales_amount FROM silver_clean
    UNION ALL SELECT 'region', region, sales_amount FROM silver_clean
), totals AS (
    SELECT column_name, label, upper(trim(label, ' ')) AS canonical, count(*) AS orders,
           sum(sales_amount) AS total_sales
    FROM labels
    WHERE label IS NOT NULL
    GROUP BY column_name, label
)
SELECT *, row_number() OVER (PARTITION BY column_name, canonical ORDER BY orders DESC, label) = 1
           AS is_dominant
FROM totals
QUALIFY count(*) OVER (PARTITION BY column_name, canonical) > 1
