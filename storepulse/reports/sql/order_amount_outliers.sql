WITH amounts AS (
    SELECT * FROM silver_clean WHERE store_id IS NOT NULL AND isfinite(sales_amount)
), quartiles AS (
    SELECT store_id,
           list_sort(list(sales_amount))[(count(*) + 3) // 4] AS q1,
           list_sort(list(sales_amount))[(3 * count(*) + 3) // 4] AS q3
    FROM amounts
    GROUP BY store_id
    HAVING count(*) >= 20
)
SELECT order_id, store_id, sales_amount, q1, q3,
       CASE WHEN sales_amount - q3 > 3 * (q3 - q1) + 0.001 THEN 'high'
            WHEN q1 - sales_amount > 3 * (q3 - q1) + 0.001 THEN 'low' END AS side
FROM amounts JOIN quartiles USING (store_id)
WHERE side IS NOT NULL
