-- The deliveries are merged in two runs, the earlier half of them first.
WITH middle AS (
    SELECT quantile_disc(DISTINCT delivery_no, 0.5) AS delivery_no FROM order_increments
), per_run AS (
    SELECT * FROM order_versions
    QUALIFY row_number() OVER (
        PARTITION BY order_id, delivery_no > (SELECT delivery_no FROM middle)
        ORDER BY delivery_no DESC
    ) = 1
)
SELECT *, true AS is_added FROM per_run WHERE delivery_no IS NOT NULL
UNION ALL
SELECT *, false FROM per_run
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_no DESC NULLS LAST) > 1
