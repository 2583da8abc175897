-- with retail_orders = bronze_ingest
SELECT *
FROM table_totals
