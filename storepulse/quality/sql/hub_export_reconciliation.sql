SELECT coalesce(e.order_id, h.order_id) AS order_id,
       CASE WHEN e.order_id IS NULL THEN 'hub_only'
            WHEN h.order_id IS NULL THEN
                CASE WHEN e.order_time::DATE BETWEEN '2024-02-26' AND '2024-03-31'
                     THEN 'export_only' END
            WHEN e.store_id IS DISTINCT FROM h.store_id
              OR e.sales_amount IS DISTINCT FROM h.sales_amount
              OR e.quantity IS DISTINCT FROM h.quantity THEN 'differs' END AS status,
       e.store_id AS export_store_id, h.store_id AS hub_store_id,
       e.sales_amount AS export_amount, h.sales_amount AS hub_amount
FROM (SELECT * FROM silver_clean WHERE order_id IS NOT NULL) e
FULL JOIN stream_silver_clean h ON e.order_id = h.order_id
WHERE status IS NOT NULL
