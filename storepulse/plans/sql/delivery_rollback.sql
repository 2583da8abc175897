WITH restored AS (
    SELECT * FROM order_versions
    WHERE delivery_no IS DISTINCT FROM 7
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_no DESC NULLS LAST) = 1
)
SELECT withdrawn.order_id,
       CASE WHEN restored.is_temp_anomaly IS NULL THEN 'deleted' ELSE 'restored' END AS action,
       withdrawn.store_id AS withdrawn_store_id, withdrawn.sales_amount AS withdrawn_amount,
       restored.order_time, restored.store_id, restored.sales_amount, restored.delivery_no
FROM silver_upsert AS withdrawn
LEFT JOIN restored ON withdrawn.order_id IS NOT DISTINCT FROM restored.order_id
WHERE withdrawn.delivery_no = 7
