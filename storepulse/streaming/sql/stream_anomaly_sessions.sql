WITH pauses AS (
    SELECT *, order_time > lag(order_time) OVER (PARTITION BY store_id ORDER BY order_time)
                           + INTERVAL 6 HOURS AS opens
    FROM timely_messages
    WHERE anomaly_flag > 0
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY store_id ORDER BY order_time) AS incident
    FROM pauses
)
SELECT store_id, min(order_time) AS start_time, max(order_time) AS end_time,
       count(DISTINCT order_id) AS orders, max(temperature) AS max_temp
FROM numbered
GROUP BY store_id, incident
