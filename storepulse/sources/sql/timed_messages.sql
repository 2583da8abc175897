SELECT * REPLACE ($parsed_time AS order_time)
FROM parsed_messages
WHERE order_id IS NOT NULL
