SELECT *,
       CASE WHEN regexp_full_match(fields[1], ' *[+-]?\d+ *')
            THEN try_cast(fields[1] AS BIGINT) END AS order_id,
       fields[2] AS order_time,
       fields[3] AS store_id,
       fields[4] AS region,
       try_cast(fields[5] AS DOUBLE) AS sales_amount,
       CASE WHEN regexp_full_match(fields[6], ' *[+-]?\d+ *')
            THEN try_cast(fields[6] AS INT) END AS quantity,
       try_cast(fields[7] AS DOUBLE) AS temperature,
       CASE WHEN regexp_full_match(fields[8], ' *[+-]?\d+ *')
            THEN try_cast(fields[8] AS INT) END AS anomaly_flag,
       fields[9] AS anomaly_type
FROM csv_fields
