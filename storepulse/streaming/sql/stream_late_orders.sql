WITH lags AS (
    SELECT *, epoch_us(enqueued_time) - epoch_us(order_time) AS micros FROM timed_messages
)
SELECT hub_partition, date_trunc('hour', enqueued_time) AS hour_start, count(*) AS messages,
       count(*) FILTER (micros IS NULL) AS untimed,
       count(*) FILTER (micros < 0) AS early,
       count(*) FILTER (micros BETWEEN 0 AND 300e6) AS on_time,
       count(*) FILTER (micros > 300e6 AND micros <= 86400e6) AS late,
       count(*) FILTER (micros > 86400e6) AS very_late,
       floor(max(micros) / 1e6)::BIGINT AS max_lag_seconds
FROM lags
GROUP BY hub_partition, hour_start
