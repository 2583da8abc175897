WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN
                  CASE WHEN json_type(body) = 'OBJECT' THEN body END
              END AS document
    FROM order_messages
)
SELECT message_id, hub_partition, enqueued_time, body,
       CASE WHEN json_type(document, 'order_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> 'order_id' AS BIGINT) END AS order_id,
       document ->> 'order_time' AS order_time,
       document ->> 'store_id' AS store_id,
       document ->> 'region' AS region,
       CASE WHEN json_type(document, 'sales_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(document ->> 'sales_amount' AS DOUBLE) END AS sales_amount,
       CASE WHEN json_type(document, 'quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> 'quantity' AS INT) END AS quantity,
       CASE WHEN json_type(document, 'temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(document ->> 'temperature' AS DOUBLE) END AS temperature,
       CASE WHEN json_type(document, 'anomaly_flag') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> 'anomaly_flag' AS INT) END AS anomaly_flag,
       document ->> 'anomaly_type' AS anomaly_type,
       document IS NULL AS is_malformed
FROM documents
