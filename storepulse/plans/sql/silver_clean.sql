SELECT * REPLACE (upper(region) AS region, coalesce(anomaly_type, 'None') AS anomaly_type),
       CASE WHEN temperature < 0 OR temperature > 35 THEN 1 ELSE 0 END AS is_temp_anomaly
FROM dedup_by_key
