-- with retail_orders = stream_bronze_ingest
-- with silver_clean = stream_silver_clean
SELECT *
FROM table_totals
