-- with silver_clean = silver_upsert
SELECT *
FROM table_totals
WHERE table_name != 'bronze.bronze'
