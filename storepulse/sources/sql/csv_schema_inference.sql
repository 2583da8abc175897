WITH header AS (
    SELECT unnest(range(1, 10))::INT AS position,
           unnest(['order_id', 'order_time', 'store_id', 'region', 'sales_amount', 'quantity',
                   'temperature', 'anomaly_flag', 'anomaly_type']) AS column_name
), cells AS (
    SELECT unnest(range(1, len(fields) + 1)) AS position, unnest(fields) AS order_time
    FROM csv_fields
), kinds AS (
    SELECT position, order_time AS text, regexp_full_match(text, ' *[+-]?\d+ *') AS is_whole,
           $parsed_time IS NOT NULL AS is_time
    FROM cells
    WHERE order_time IS NOT NULL
)
SELECT position, column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN bool_and(is_whole AND try_cast(text AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(try_cast(text AS DOUBLE) IS NOT NULL) THEN 'double'
            WHEN bool_and(is_time AND len(text) = 10) THEN 'date'
            WHEN bool_and(is_time) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(text) AS filled_count
FROM header LEFT JOIN kinds USING (position)
GROUP BY position, column_name
