-- with silver_clean = silver_upsert
SELECT *
FROM monthly_sales
