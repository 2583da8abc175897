WITH months AS (
    SELECT m.region, m.month, m.total_sales, p.total_sales AS previous_sales,
           sum(m.total_sales) OVER (PARTITION BY m.region, year(m.month) ORDER BY m.month)
               AS year_to_date,
           sum(m.total_sales) OVER (PARTITION BY m.month) AS chain_sales
    FROM monthly_sales m
    LEFT JOIN monthly_sales p
        ON p.region IS NOT DISTINCT FROM m.region AND p.month = m.month - INTERVAL 1 MONTH
    WHERE m.month IS NOT NULL
)
SELECT region, month, total_sales, previous_sales,
       CASE WHEN round(previous_sales, 2) <> 0 THEN total_sales / previous_sales END
           AS growth_factor,
       year_to_date,
       CASE WHEN round(chain_sales, 2) <> 0 THEN total_sales / chain_sales END AS month_share
FROM months
