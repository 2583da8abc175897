WITH measured AS (
    SELECT store_id, date_trunc('hour', order_time) AS hour_start, count(*) AS readings,
           avg(temperature) AS temperature
    FROM silver_clean
    WHERE store_id IS NOT NULL AND order_time IS NOT NULL AND temperature BETWEEN -50 AND 100
    GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER hours) AS apart,
           lead(temperature) OVER hours AS next_temperature
    FROM measured
    WINDOW hours AS (PARTITION BY store_id ORDER BY hour_start)
)
SELECT * FROM measured
UNION ALL
SELECT store_id, hour_start + to_hours(step), 0,
       temperature + (next_temperature - temperature) * step / apart
FROM gaps, range(1, 12) AS steps(step)
WHERE apart <= 12 AND step < apart
