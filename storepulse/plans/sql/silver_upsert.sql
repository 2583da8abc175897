SELECT *
FROM order_versions
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_no DESC NULLS LAST) = 1
