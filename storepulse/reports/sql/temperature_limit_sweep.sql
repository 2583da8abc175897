WITH limits AS (
    SELECT low_limit, unnest([25, 30, 35, 40]) AS high_limit
    FROM (SELECT unnest([-5, 0, 5, 10]) AS low_limit)
)
SELECT low_limit, high_limit, count(anomaly_flag) AS alerts,
       count(*) FILTER (anomaly_flag > 0) AS flagged_alerts,
       count(DISTINCT store_id) AS alert_stores,
       flagged_alerts / nullif(alerts, 0) AS alert_precision,
       flagged_alerts / (SELECT nullif(count(*), 0) FROM silver_clean WHERE anomaly_flag > 0)
           AS alert_recall
FROM limits
LEFT JOIN silver_clean
    ON anomaly_flag IS NOT NULL AND (temperature < low_limit OR temperature > high_limit)
GROUP BY low_limit, high_limit
