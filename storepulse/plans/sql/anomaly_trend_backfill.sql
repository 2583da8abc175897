SELECT * FROM anomaly_trend WHERE day IS NULL OR day NOT BETWEEN '2024-03-01' AND '2024-03-31'
UNION ALL
SELECT * FROM corrected_trend WHERE day BETWEEN '2024-03-01' AND '2024-03-31'
