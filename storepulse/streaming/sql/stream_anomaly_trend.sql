-- with silver_clean = stream_silver_clean
SELECT *
FROM anomaly_trend
