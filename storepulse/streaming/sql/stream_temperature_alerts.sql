WITH distinct_readings AS (
    SELECT DISTINCT order_id, store_id, order_time, temperature
    FROM timely_messages
    WHERE temperature IS NOT NULL
), windows AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTES, order_time) - to_minutes(unnest([0, 30, 60, 90]))
               AS window_start
    FROM distinct_readings
)
SELECT store_id, window_start, count(*) AS readings,
       count(*) FILTER (temperature < 0 OR temperature > 35) AS out_of_range,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM windows
GROUP BY store_id, window_start
HAVING out_of_range > 0
