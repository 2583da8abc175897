-- Only the earlier half of the deliveries counts.
SELECT *
FROM order_versions
WHERE delivery_no IS NULL
   OR delivery_no <= (SELECT quantile_disc(DISTINCT delivery_no, 0.5) FROM order_increments)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_no DESC NULLS LAST) = 1
