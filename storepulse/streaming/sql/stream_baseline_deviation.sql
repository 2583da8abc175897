WITH baselines AS (
    SELECT store_id, avg(temperature) AS baseline_mean, stddev_samp(temperature) AS deviation
    FROM silver_clean
    WHERE temperature BETWEEN 0 AND 35 AND anomaly_flag = 0 AND order_time < '2024-02-26'
    GROUP BY store_id
    HAVING count(*) >= 30 AND count(DISTINCT temperature) > 1
)
SELECT message_id, order_id, store_id, temperature, baseline_mean,
       (temperature - baseline_mean) / deviation AS z_score,
       temperature BETWEEN 0 AND 35 AS inside_limits
FROM timed_messages JOIN baselines USING (store_id)
WHERE abs(z_score) > 4
