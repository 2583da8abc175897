SELECT *
FROM timed_messages
WHERE store_id IS NOT NULL
  AND enqueued_time BETWEEN order_time - INTERVAL 1 HOUR AND order_time + INTERVAL 24 HOURS
