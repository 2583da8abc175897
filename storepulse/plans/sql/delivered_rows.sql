SELECT * EXCLUDE (device_id, delivery_no)
FROM order_increments
