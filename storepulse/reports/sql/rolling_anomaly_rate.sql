WITH days AS (
    SELECT store_id, order_time::DATE AS day, count(*) AS n,
           count(*) FILTER (anomaly_flag::BIGINT + is_temp_anomaly > 0) AS anomalous
    FROM silver_clean
    WHERE store_id IS NOT NULL AND order_time IS NOT NULL
    GROUP BY store_id, day
), sums AS (
    SELECT d.store_id, d.day,
           (sum(e.n) FILTER (d.day - e.day <= 6))::BIGINT AS orders_7d,
           (sum(e.anomalous) FILTER (d.day - e.day <= 6))::BIGINT AS anomalous_7d,
           sum(e.n) FILTER (d.day - e.day > 6) AS prior_orders,
           sum(e.anomalous) FILTER (d.day - e.day > 6) AS prior_anomalous
    FROM days d JOIN days e ON d.store_id = e.store_id AND d.day - e.day BETWEEN 0 AND 34
    GROUP BY d.store_id, d.day
)
SELECT store_id, day, orders_7d, anomalous_7d, anomalous_7d / orders_7d AS rate_7d,
       prior_anomalous / prior_orders AS prior_rate,
       coalesce(anomalous_7d >= 3 AND anomalous_7d * prior_orders > 2 * prior_anomalous * orders_7d,
                false) AS is_spike
FROM sums
