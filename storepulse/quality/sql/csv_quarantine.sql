SELECT line_id, file_name, line,
       CASE WHEN len(fields) <> 9 THEN 'field_count'
            WHEN (fields[1] IS NOT NULL AND order_id IS NULL)
              OR (fields[5] IS NOT NULL AND sales_amount IS NULL)
              OR (fields[6] IS NOT NULL AND quantity IS NULL)
              OR (fields[7] IS NOT NULL AND temperature IS NULL)
              OR (fields[8] IS NOT NULL AND anomaly_flag IS NULL) THEN 'bad_number'
            WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN order_time IS NOT NULL AND $parsed_time IS NULL THEN 'bad_time' END AS reason
FROM csv_orders
WHERE reason IS NOT NULL
